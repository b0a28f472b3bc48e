"""Determine which runs have new data to load, and read their archives as tables.

A run is *valid* if it succeeded and its archive passes validation. A valid run is *loaded* if its
payload differs from that of the source's previous valid run. Archives are deduplicated by checksum
across runs and sources, so identical archives are opened once.
"""

from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.operators.runs import (
    RUN_ORDER,
    SOURCE_HISTORY,
    fetch_by_run_id,
    get_latest_runs,
)
from claimbook.operators.skew import repartition_if_small, skew_join, top_n_per_group
from claimbook.schemas import AREA_LAYERS, LAYERS
from claimbook.sources import archives
from claimbook.storage.folders import Scratch, checkpoint_with_metrics

# Key columns that identify the load a row belongs to.
LOAD_SCOPE = ("source_id", "run_id")

# Outcomes of runs whose archive passed validation.
VALID_OUTCOMES = ("loaded", "unchanged", "superseded")

_BASELINE_TYPE = (
    "struct<started_at: timestamp_ntz, run_id: bigint, sha256: string, load: bigint>"
)


class Loads(NamedTuple):
    """Runs with their archive validation result (``verdict``), and the records of those archives.

    After ``evaluate_runs``, ``outcomes`` holds the distinct run outcomes, so that a job can skip
    unnecessary steps.
    """

    runs: DataFrame
    records: DataFrame
    outcomes: frozenset[str] = frozenset()

    def where(self, condition: str) -> "Loads":
        return self._replace(runs=self.runs.filter(condition))

    def loaded(self) -> "Loads":
        return self.where("outcome = 'loaded'")

    def records_of(self, *layers: str) -> DataFrame:
        """Return the raw text records of ``layers``, once for each run that delivered them."""
        records = self.records.filter(F.col("layer_name").isin(*layers))
        return skew_join(
            records,
            self.runs.select("archive_id", *LOAD_SCOPE),
            ["archive_id"],
            "inner",
        )

    def layer(self, name: str) -> DataFrame:
        """Return one layer across all runs, cast to its schema and with canonical shapes."""
        typed_columns = dict(zip(LAYERS[name], archives.typed_columns(name)))
        columns = [
            column if column == "shape" else typed_columns[column]
            for column in typed_columns
        ]
        return self.records_of(name).select(*LOAD_SCOPE, *columns)

    def all_layers(self) -> DataFrame:
        """Return the rows of every layer with ``layer_name``; other layers' columns are null."""
        column_names = dict.fromkeys(
            column for columns in LAYERS.values() for column in columns
        )
        typed_columns = [
            archives.shared_column(
                [layer for layer in LAYERS if name in LAYERS[layer]], name
            )
            for name in column_names
            if name != "shape"
        ]
        return self.records_of(*LAYERS).select(
            "layer_name", *LOAD_SCOPE, *typed_columns, "shape"
        )

    def features(self) -> DataFrame:
        """Return the merged area layers in the output schema of ``cleaning.parse_shapes``."""
        raw_shape = archives.shared_column(AREA_LAYERS, "shape")
        layer_no = F.array_position(F.lit(list(AREA_LAYERS)), F.col("layer_name")) - 1
        return self.records_of(*AREA_LAYERS).select(
            *LOAD_SCOPE,
            layer_no.cast("int").alias("layer_no"),
            "fid",
            archives.shared_column(AREA_LAYERS, "process_id"),
            archives.shared_column(AREA_LAYERS, "area_ha"),
            "shape",
            F.when(F.isnull("shape"), raw_shape).alias("unreadable_shape"),
        )


def open_archives(
    runs: DataFrame,
    wanted: DataFrame,
    layers: Collection[str] = LAYERS,
    scratch: Scratch | None = None,
) -> Loads:
    """Validate the archives of the ``wanted`` rows of a materialized log and read ``layers``."""
    scratch = scratch or Scratch(runs.sparkSession, "records")
    unique_archives = wanted.groupBy("sha256").agg(F.min("run_id").alias("archive_id"))
    payloads = fetch_by_run_id(
        runs.select("run_id", "payload"),
        unique_archives.selectExpr("archive_id AS run_id"),
    )
    records = scratch.split_table(
        _read_run_records(repartition_if_small(payloads, runs), layers), "layer_name"
    )
    verdicts = unique_archives.join(
        archives.get_first_errors(records), "archive_id", "left"
    )
    return Loads(
        skew_join(
            wanted, verdicts.fillna({"verdict": archives.VALID_VERDICT}), ["sha256"]
        ),
        records,
    )


def _read_run_records(runs: DataFrame, layers: Collection[str]) -> DataFrame:
    is_requested = F.col("layer_name").isin(list(layers))
    with_shapes = any(layer in AREA_LAYERS for layer in layers)
    return (
        archives.read_records(
            runs.selectExpr("run_id AS archive_id", "payload"), with_shapes
        )
        .filter(
            is_requested
            | F.isnotnull("fault")
            | F.col("layer_name").isin(archives.KEYED_LAYERS)
        )
        .withColumn("fields", F.when(is_requested, F.col("fields")))
    )


def evaluate_runs(
    runs: DataFrame,
    run_log: DataFrame,
    layers: Collection[str] = LAYERS,
    source_states: DataFrame | None = None,
    scratch: Scratch | None = None,
) -> Loads:
    """Assign each run in ``run_log`` an ``outcome`` and its source's resulting published state.

    ``source_states`` is the output of ``get_source_states`` for earlier runs. A valid run that is
    older than its source's state is 'superseded': it is recorded, but can't replace newer data. A
    source's published payload is known to be valid, so it is only extracted again if the source
    reverts to it after a different payload.
    """
    scratch = scratch or Scratch(runs.sparkSession, "loads")
    is_changed = F.expr("succeeded AND sha256 IS DISTINCT FROM baseline.sha256")
    run_log, metrics = checkpoint_with_metrics(
        _with_baseline(run_log, source_states), differing=F.count_if(is_changed)
    )
    if metrics["differing"]:
        extracted = open_archives(runs, run_log.filter(is_changed), layers, scratch)
        verdicts = extracted.runs.select(
            "run_id", "archive_id", "verdict", "layer_name"
        )
        validated = run_log.join(verdicts, "run_id", "left")
        records = extracted.records
    else:
        null_columns = (
            "bigint(NULL) archive_id",
            "string(NULL) verdict",
            "string(NULL) layer_name",
        )
        validated = run_log.selectExpr("*", *null_columns)
        records = _read_run_records(runs.limit(0), layers)
    verdict = F.when(
        F.col("succeeded"), F.coalesce("verdict", F.lit(archives.VALID_VERDICT))
    )
    validated = validated.withColumn("verdict", verdict).withColumn(
        "setback", _skip_reason()
    )
    outcomes = scratch.table(_assign_outcomes(validated))

    needs_reload = F.expr("outcome = 'loaded' AND archive_id IS NULL")
    distinct_outcomes, reload_count = outcomes.agg(
        F.collect_set("outcome"), F.count_if(needs_reload)
    ).first()
    if reload_count:
        runs_to_reload = outcomes.filter(needs_reload).drop(
            "archive_id", "verdict", "layer_name"
        )
        reloaded = open_archives(runs, runs_to_reload, layers, scratch)
        outcomes = scratch.table(
            outcomes.filter(~needs_reload).unionByName(reloaded.runs)
        )
        records = records.unionByName(reloaded.records)
    return Loads(outcomes, records, frozenset(distinct_outcomes))


def replay_manifest(manifest: DataFrame) -> DataFrame:
    """Recompute the manifest rows of full source histories as if the runs had arrived in order."""
    skip_reason = F.when(~F.col("outcome").isin(*VALID_OUTCOMES), F.col("outcome"))
    validated = manifest.withColumns(
        {"setback": skip_reason, "archive_id": F.lit(None).cast("bigint")}
    )
    return _assign_outcomes(_with_baseline(validated, None))


def _with_baseline(run_log: DataFrame, source_states: DataFrame | None) -> DataFrame:
    if source_states is None:
        return run_log.withColumn("baseline", F.lit(None).cast(_BASELINE_TYPE))
    baseline = F.struct("started_at", "run_id", "sha256", "published_run_id").cast(
        _BASELINE_TYPE
    )
    return skew_join(
        run_log,
        source_states.select("source_id", baseline.alias("baseline")),
        ["source_id"],
    )


def _skip_reason() -> Column:
    """Return the reason a run does not update its source's state, or null if it does."""
    baseline = F.col("baseline")
    is_late = F.struct(*RUN_ORDER) < F.struct(
        *(f"baseline.{column}" for column in RUN_ORDER)
    )
    return (
        F.when(F.isnull("sha256"), "download_failed")
        .when(~F.col("succeeded"), "interrupted")
        .when(F.col("verdict") != archives.VALID_VERDICT, "rejected")
        .when(baseline.isNotNull() & is_late, "superseded")
    )


def _assign_outcomes(validated: DataFrame) -> DataFrame:
    with_last_valid = SOURCE_HISTORY.last_before(
        SOURCE_HISTORY.slice(validated),
        last_good=F.expr("if(setback IS NULL, struct(started_at, sha256), NULL)"),
    )
    is_unchanged = "sha256 = coalesce(last_good.sha256, baseline.sha256)"
    outcome = F.expr(f"coalesce(setback, if({is_unchanged}, 'unchanged', 'loaded'))")
    with_outcome = with_last_valid.withColumn("outcome", outcome)
    load_id_expr = "if(outcome = 'loaded', run_id, NULL)"
    return SOURCE_HISTORY.last_before(
        with_outcome, last_load=F.expr(load_id_expr)
    ).selectExpr(
        "run_id",
        "source_id",
        "started_at",
        "http_status",
        "sha256",
        "size_bytes",
        "archive_id",
        "verdict",
        "layer_name",
        "outcome",
        "coalesce(last_load, baseline.load) AS previous_load_id",
        f"coalesce({load_id_expr}, last_load, baseline.load) AS published_run_id",
        "date(if(setback IS NULL, started_at, coalesce(last_good.started_at, baseline.started_at)))"
        " AS reference_date",
    )


def get_source_states(outcomes: DataFrame) -> DataFrame:
    """Return each source's latest valid run in ``outcomes``, if any, and its published state."""
    valid_runs = outcomes.filter("outcome IN ('loaded', 'unchanged')")
    return get_latest_runs(
        valid_runs.select(
            "source_id", *RUN_ORDER, "sha256", "published_run_id", "reference_date"
        )
    )


def load_latest_valid(runs: DataFrame, run_log: DataFrame, scratch: Scratch) -> Loads:
    """Open the archives of each source's successful runs, newest first, until one is valid.

    ``run_log`` should be materialized. Each batch is twice the size of all previous batches combined,
    which keeps iterations few and opens at most three times as many archives as a source needs.
    """
    newest_first = [F.desc(column) for column in RUN_ORDER]
    pending, results, depth = run_log.filter("succeeded"), [], 0
    while True:
        ranked = top_n_per_group(
            pending, ["source_id"], newest_first, 2 * depth or 1, "age"
        )
        batch, metrics = checkpoint_with_metrics(ranked.drop("age"), runs=F.count("*"))
        if results and not metrics["runs"]:
            return Loads(*(reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)))
        extracted = open_archives(runs, batch, scratch=scratch)
        validated = scratch.table(extracted.runs)
        resolved_sources = (
            validated.filter(F.col("verdict") == archives.VALID_VERDICT)
            .select("source_id")
            .distinct()
        )
        pending = skew_join(pending, resolved_sources, ["source_id"], "anti").join(
            validated, "run_id", "anti"
        )
        results, depth = [*results, (validated, extracted.records)], 3 * depth or 1
