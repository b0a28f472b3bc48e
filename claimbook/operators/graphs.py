"""Connected components and parent chain resolution in a logarithmic number of iterations."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.kernels.graph import least_connected
from claimbook.operators.skew import skew_join
from claimbook.storage.folders import checkpoint_with_metrics

# Approximate maximum number of edges a task processes per chunk, regardless of partition size.
LINKS_AT_ONCE = 2_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the bigint edge list ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. In each iteration, tasks compute local components
    and pick their representatives by hash. Components that share a node are linked for the next
    iteration. A node's edges go to one task unless the rebalance splits a skewed partition, so the
    graph shrinks by a constant factor per iteration regardless of its topology.
    """
    label_dfs = []
    while True:
        seed = len(label_dfs)
        local_components = (
            links.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .hint("rebalance", "a")
            .sortWithinPartitions("a")
            .selectExpr(
                "a",
                "b",
                f"xxhash64({seed}, a) AS lot_a",
                f"xxhash64({seed}, b) AS lot_b",
            )
            .mapInArrow(_find_local_components, "node bigint, name bigint")
        )
        # A node gets at most one label per chunk that contains any of its edges.
        labels, metrics = checkpoint_with_metrics(
            local_components.groupBy("node").agg(F.collect_set("name").alias("names")),
            shared_nodes=F.count_if(F.size("names") > 1),
        )
        label_dfs.append(labels.select("node", F.array_min("names").alias("component")))
        if not metrics["shared_nodes"]:
            return reduce(_relabel_components, reversed(label_dfs))
        links = labels.selectExpr("array_min(names) AS a", "explode(names) AS b")
        links = links.filter("a != b").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, inverse_idx = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.r_[hash_a, hash_b][first_idx].argsort(kind="stable")
        roots = least_connected(
            len(nodes), *hash_order.argsort()[inverse_idx].reshape(2, -1)
        )
        yield pa.record_batch(
            {"node": nodes[hash_order], "name": nodes[hash_order][roots]}
        )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= LINKS_AT_ONCE:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    label_mapping = later.selectExpr("node AS component", "component AS merged")
    return skew_join(earlier, label_mapping, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow ``target`` from each unique ``node`` to the last node of its chain.

    Returns ``node``, ``last_node``, ``steps`` and ``status``. The status is 'rooted' if the last
    node has no target, 'broken' if its target does not exist, and 'cycle' (with null ``last_node``
    and ``steps``) if the chain never ends.

    Pointer jumping doubles the distance covered in each iteration. If an iteration resolves no
    chain, only cycles remain, since a longer chain would contain a node at the distance just tried.
    """
    valid_targets = pointers.selectExpr("node AS target", "true AS goes_on")
    chains = skew_join(pointers, valid_targets, ["target"]).selectExpr(
        "node",
        "if(goes_on, target, node) AS last_node",
        "if(goes_on, 1L, 0L) AS steps",
        "CASE WHEN target IS NULL THEN 'rooted' WHEN goes_on IS NULL THEN 'broken' END AS status",
    )
    union_all = partial(reduce, DataFrame.unionByName)
    resolved_dfs = []
    while True:
        chains, metrics = checkpoint_with_metrics(
            chains, finished=F.count("status"), open=F.count_if(F.isnull("status"))
        )
        if not (metrics["finished"] and metrics["open"]):
            break
        next_hops = union_all([*resolved_dfs, chains]).selectExpr(
            "node AS last_node", "struct(last_node, steps, status) AS onward"
        )
        resolved_dfs.append(chains.filter("status IS NOT NULL"))
        chains = skew_join(
            chains.filter("status IS NULL"), next_hops, ["last_node"]
        ).selectExpr(
            "node", "onward.last_node", "steps + onward.steps AS steps", "onward.status"
        )
    return union_all([*resolved_dfs, chains]).selectExpr(
        "node",
        "if(status IS NULL, NULL, last_node) AS last_node",
        "if(status IS NULL, NULL, steps) AS steps",
        "coalesce(status, 'cycle') AS status",
    )
