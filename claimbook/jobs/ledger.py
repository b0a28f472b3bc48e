"""Persistent state for jobs that process snapshot runs incrementally.

``manifest`` records every processed run and its outcome. ``sources`` records each source's latest
valid run and published load. Both are committed atomically with the data they describe, so an
interrupted job records nothing and replaying old runs is a no-op.
"""

from collections.abc import Collection
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.jobs.rebuild import get_sort_keys
from claimbook.operators import loads
from claimbook.operators.loads import LOAD_SCOPE, Loads
from claimbook.operators.runs import build_run_log
from claimbook.operators.skew import cluster_by_keys, skew_join
from claimbook.schemas import LAYERS
from claimbook.session import run_concurrently
from claimbook.storage.backups import find_unrecorded_runs
from claimbook.storage.folders import Scratch
from claimbook.storage.store import Draft, Release, Store
from claimbook.storage.upkeep import LOOKUP_KEYS, describe_scoped_key_layout

# The layers, cleaned features and marts are load-scoped, and sorted by key within each load.
LOAD_SORT_KEYS = get_sort_keys(LOAD_SCOPE)

# Approximate in-memory size of the layer rows sorted by one task.
SORT_BYTES = 64 << 20


def classify_new_runs(
    runs: DataFrame, base: Release, layers: Collection[str], scratch: Scratch
) -> Loads | None:
    """Return the outcomes and records of runs not in the manifest, or None if there are none."""
    new_runs_df = find_unrecorded_runs(runs, base)
    if new_runs_df is None:
        return None
    return loads.evaluate_runs(
        runs, build_run_log(new_runs_df), layers, base.get("sources"), scratch
    )


def should_run_step(draft: Draft, decided: Loads, *outcomes: str) -> bool:
    """Check if any run has one of ``outcomes``. Always true initially, to create all tables."""
    return "manifest" not in draft.base or not decided.outcomes.isdisjoint(outcomes)


def record(draft: Draft, decided: Loads) -> None:
    """Append the runs to the manifest and upsert the state of sources that had a valid run."""
    steps = [lambda: draft.append("manifest", decided.runs.drop("archive_id"))]
    if should_run_step(draft, decided, "loaded", "unchanged"):
        states_df = loads.get_source_states(decided.runs)
        steps.append(lambda: draft.upsert("sources", states_df, ["source_id"]))
    run_concurrently(draft.store.spark, *steps)


def append_layers(draft: Draft, loaded: Loads) -> dict[str, DataFrame]:
    """Append the loads' nine layers sorted by lookup key, using one join, shuffle and write."""
    layers_df = loaded.all_layers()
    num_partitions = _estimate_sort_partitions(loaded, len(layers_df.columns))
    layers_df = cluster_by_keys(
        layers_df, "layer_name", *LOAD_SCOPE, *LOOKUP_KEYS, ranges=num_partitions
    )
    columns = {
        name: [*LOAD_SCOPE, *layer_columns] for name, layer_columns in LAYERS.items()
    }
    return draft.append_split(layers_df, "layer_name", columns, LOAD_SORT_KEYS)


def _estimate_sort_partitions(loaded: Loads, columns: int) -> int:
    """Estimate the range partitions needed to sort all layers within ``SORT_BYTES`` per task.

    Rows have ``columns`` fields, mostly nulls, which take eight bytes each in memory but almost
    none in a shuffle. Range partitions have equal row counts, so the widest layer large enough to
    fill a partition determines the row limit.
    """
    row_size = F.expr(
        f"{8 * columns} + octet_length(concat_ws('', fields)) + nvl(length(shape), 0)"
    )
    layer_stats_df = (
        loaded.records_of(*LAYERS)
        .groupBy("layer_name")
        .agg(F.count("*"), F.sum(row_size))
    )
    sizes = layer_stats_df.drop("layer_name").collect()
    total_rows, total_bytes = (sum(layer[i] for layer in sizes) for i in range(2))
    extrapolated_bytes = [
        total_rows * nbytes / rows for rows, nbytes in sizes if nbytes > SORT_BYTES
    ]
    return ceil(max([total_bytes, *extrapolated_bytes]) / SORT_BYTES)


def filter_current_loads(rows: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``run_id`` matches their source's published load."""
    return skew_join(
        rows, sources_df.selectExpr("published_run_id AS run_id"), ["run_id"], "semi"
    )


def published(release: Release, name: str) -> DataFrame:
    """Return the published view of a load-scoped table: the rows of each source's latest load."""
    df = release[name]
    return filter_current_loads(df, release["sources"]).select(*df.columns)


def summarize_published_layout(release: Release) -> DataFrame:
    """Report the published key range and out-of-order files for each source and sorted table."""
    current_loads_df = release["sources"].selectExpr(
        "source_id", "published_run_id AS run_id"
    )
    return describe_scoped_key_layout(
        {name: release[name] for name in LOAD_SORT_KEYS if name in release},
        current_loads_df,
    )


def prune_old_loads(store: Store) -> Release:
    """Rewrite the layers, cleaned features and marts to keep only the published loads.

    No job prunes automatically. Published data is unchanged, and all findings are retained.
    """
    draft = store.draft()
    sort_keys = {
        name: keys for name, keys in LOAD_SORT_KEYS.items() if name in draft.base
    }
    draft.replace_all(
        {
            n: cluster_by_keys(published(draft.base, n), *sort_keys[n])
            for n in sort_keys
        },
        sort_keys,
    )
    return draft.publish()
