"""Raw ingestion: validate archives, extract them and load the nine layers without cleaning."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.jobs import ledger
from claimbook.operators import cleaning, loads
from claimbook.operators.runs import (
    RUN_ORDER,
    fetch_by_run_id,
    is_downloaded,
    get_latest_runs,
    build_run_log,
)
from claimbook.operators.skew import repartition_if_small, skew_join
from claimbook.schemas import LAYERS
from claimbook.session import run_concurrently
from claimbook.sources.archives import VALID_VERDICT, expand_members
from claimbook.storage.folders import Scratch, checkpoint, checkpoint_with_metrics
from claimbook.storage.store import Release, Store

_VERDICT_COLUMNS = ("run_id", "source_id", "verdict", "layer_name")


def validate_archives(runs: DataFrame, store: Store) -> Release:
    """Publish each download's validation result to ``verdicts``, invalid ones to ``quarantine``."""
    draft = store.draft("validation")
    run_log_df = checkpoint(build_run_log(runs.filter(is_downloaded())))
    with Scratch(store.spark, "validation") as scratch:
        validated_df = loads.open_archives(runs, run_log_df, (), scratch).runs
        verdicts_df = draft.replace("verdicts", validated_df.select(*_VERDICT_COLUMNS))
    invalid_df = fetch_by_run_id(
        runs.select("run_id", "payload"),
        verdicts_df.filter(F.col("verdict") != VALID_VERDICT),
    )
    draft.replace("quarantine", invalid_df.select(*_VERDICT_COLUMNS, "payload"))
    return draft.publish()


def expand_archives(runs: DataFrame, store: Store) -> Release:
    """Extract all downloads, publishing file metadata to ``members`` and errors to ``refused``.

    File data is stored in ``contents`` as chunks keyed by ``offset``, so a member can be of any
    size and its name cannot cause path traversal outside the store.
    """
    payloads_df = runs.filter(is_downloaded()).selectExpr(
        "run_id AS archive_id", "payload"
    )
    chunks_df = expand_members(repartition_if_small(payloads_df)).withColumnRenamed(
        "archive_id", "run_id"
    )
    draft = store.draft()
    member_keys = ["run_id", "member_name"]
    size = (F.col("offset") + F.octet_length("content")).alias("size_bytes")
    error = F.format_string("the archive of run %d is refused: %s", "run_id", "fault")
    with Scratch(store.spark, "members") as scratch:
        chunks_df = scratch.table(chunks_df).withColumn("error", error)
        draft.replace_all(
            {
                "members": chunks_df.filter("sha256 IS NOT NULL").select(
                    *member_keys, size, "sha256"
                ),
                "contents": chunks_df.filter("fault IS NULL").select(
                    *member_keys, "offset", "content"
                ),
                "refused": chunks_df.filter("fault IS NOT NULL").select(
                    "run_id", "fault", "error"
                ),
            }
        )
    return draft.publish()


def ingest_layers(runs: DataFrame, store: Store) -> Release:
    """Load each source's latest valid archive, unless the store already has it or a newer one.

    The nine layers and ``unreadable_shapes`` are load-scoped; read them with ``ledger.published``.
    ``refused`` records why newer archives were rejected. No release is published if nothing is new.
    """
    draft = store.draft("ingest")
    is_initial_load = "sources" not in draft.base
    run_log_df = build_run_log(
        runs if is_initial_load else _get_pending_runs(runs, draft.base)
    )
    run_log_df, metrics = checkpoint_with_metrics(
        run_log_df, successes=F.count_if("succeeded")
    )
    if not (metrics["successes"] or is_initial_load):
        return draft.base
    with Scratch(store.spark, "ingest") as scratch:
        loaded, is_valid, steps = (
            loads.load_latest_valid(runs, run_log_df, scratch),
            F.col("verdict") == VALID_VERDICT,
            [],
        )
        has_valid, has_invalid = loaded.runs.agg(
            F.bool_or(is_valid), F.bool_or(~is_valid)
        ).first()
        if has_valid or is_initial_load:
            latest_loads = loaded._replace(
                runs=scratch.table(get_latest_runs(loaded.runs.filter(is_valid)))
            )
            unreadable_df = cleaning.get_unreadable_features(latest_loads.features())
            states_df = latest_loads.runs.select("source_id", *RUN_ORDER, "sha256")
            states_df = states_df.withColumn("published_run_id", F.col("run_id"))
            steps += [
                partial(ledger.append_layers, draft, latest_loads),
                partial(draft.append, "unreadable_shapes", unreadable_df),
                partial(draft.upsert, "sources", states_df, ["source_id"]),
            ]
        if has_invalid or is_initial_load:
            rejected_df = loaded.runs.filter(~is_valid).select(*_VERDICT_COLUMNS)
            steps.append(partial(draft.upsert, "refused", rejected_df, ["run_id"]))
        run_concurrently(store.spark, *steps)
    return draft.publish()


def _get_pending_runs(runs: DataFrame, base: Release) -> DataFrame:
    """Return the runs that are newer than their source's current load and not already rejected."""
    sort_key = F.struct(*RUN_ORDER)
    watermarks_df = base["sources"].select("source_id", sort_key.alias("held"))
    newer_df = skew_join(
        runs.select("source_id", *RUN_ORDER), watermarks_df, ["source_id"]
    )
    newer_df = newer_df.filter(F.isnull("held") | (sort_key > F.col("held"))).select(
        "run_id"
    )
    return fetch_by_run_id(
        runs, checkpoint(newer_df.join(base["refused"], "run_id", "anti"))
    )


def summarize_layers(release: Release) -> DataFrame:
    """Count rows, null cells and text characters per source and layer, including empty layers."""
    metrics = ("row_count", "null_cells", "text_chars")
    sources_df = release["sources"].selectExpr(
        "source_id", "published_run_id AS run_id"
    )

    def compute_row_metrics(name: str) -> DataFrame:
        columns = LAYERS[name]
        return release[name].selectExpr(
            *sources_df.columns,
            f"'{name}' AS layer_name",
            "1 AS row_count",
            " + ".join(f"int({column} IS NULL)" for column in columns)
            + " AS null_cells",
            " + ".join(
                f"coalesce(length({c}), 0L)" for c in columns if columns[c] == "string"
            )
            + " AS text_chars",
        )

    source_layers_df = sources_df.withColumn(
        "layer_name", F.explode(F.lit(list(LAYERS)))
    )
    zero_counts_df = source_layers_df.withColumns(
        {metric: F.lit(0) for metric in metrics}
    )
    totals_df = (
        reduce(DataFrame.unionByName, map(compute_row_metrics, LAYERS), zero_counts_df)
        .groupBy("source_id", "layer_name", "run_id")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    return totals_df.join(sources_df, "run_id", "semi").select(*totals_df.columns)
