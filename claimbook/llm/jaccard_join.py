"""Similarity join for documents whose word n-gram sets have a high Jaccard similarity.

1. Documents with identical shingle sets collapse into one *node*, so duplicates add no more work.
2. Spark handles the top of each trie in an LSH forest. A *stem* is the shortest prefix that the
   target recall may require, and only nodes that share a stem remain candidates.
3. Candidates are packed into size-bounded *blocks*, with neighbors co-located. A text is sent once
   to each block that contains one of its neighbors, rather than once per pair or per tree.
4. For each such pair of blocks (a *tile*), a task sorts the labels into tries, shortens the
   prefixes until the target recall is reached, and verifies the candidates exactly. Each pair of
   nodes belongs to a single tile.

Words are lowercased runs of ASCII letters, digits and non-ASCII characters. A text with too few
words is one shingle. A text with no words matches only identical texts, and null matches nothing.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.kernels.graph import least_connected
from claimbook.llm.batches import make_sliced_udf
from claimbook.llm.frames import (
    document_key,
    pack_rows,
    split_by_bloom_filter,
    sanitize_text,
    workspace,
)
from claimbook.llm.groups import find_component_roots, replace_with_root
from claimbook.llm.lsh_forest import SKETCH_TYPE, LshForest
from claimbook.operators.skew import with_ordered_id, skew_join
from claimbook.storage.folders import Scratch, checkpoint_as_parquet

# Target bytes of text per block, and the minimum size that each text is counted as.
BLOCK_BYTES = 1 << 20
MIN_TEXT_BYTES = 2 << 10


class JaccardJoinResult(NamedTuple):
    """Similar ``pairs`` of representatives (one per shingle set) and the ``members`` of each."""

    pairs: DataFrame
    members: DataFrame


def similarity_classes(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ID, ``class_id`` and ``n_links`` (the number of other similar rows).

    A class is a connected component of similar rows, identified by its lowest ID, or null if it has
    none. Repeated rows count as duplicates of each other. Links are counted within tiles and never
    materialized, so the output and shuffles stay small for large clusters of near-duplicates.
    """
    classes = _assign_classes(docs, forest, id_column, text_column, block_bytes)
    return classes.select(
        F.col("document.id").alias(id_column),
        F.col("head.id").alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the lowest ID in each similarity class, preserving all columns."""
    classes = _assign_classes(docs, forest, id_column, text_column, BLOCK_BYTES)
    counts = classes.groupBy("document", "head").count()
    duplicates = counts.filter("document != head OR count > 1")
    candidates, unique = _split_candidate_documents(
        pack_rows(docs, id_column, text_column), duplicates
    )
    deduplicated = candidates.groupBy("document").agg(F.first("row").alias("row"))
    representatives = deduplicated.join(
        classes.filter("document != head"), "document", "left_anti"
    )
    return unique.union(representatives).select("row.*")


def similar_pairs(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> JaccardJoinResult:
    """Return representative pairs ``(id_a, id_b, jaccard)`` and each row's ``representative_id``."""
    with workspace(docs.sparkSession, "jaccard-join") as scratch:
        digests, nodes = _sketch_documents(
            docs, forest, id_column, text_column, scratch
        )
        tiles = _build_tiles(
            _select_texts(docs, id_column, text_column), nodes, block_bytes, scratch
        )
        pairs = _search_tiles(
            tiles,
            partial(_build_pair_table, forest),
            "a bigint, b bigint, jaccard double",
        )
        for side in "ab":
            ids = nodes.selectExpr(f"node AS {side}", f"first.id AS id_{side}")
            pairs = skew_join(pairs, ids, [side], "inner")
        members = skew_join(digests, nodes, ["digest"]).select(
            F.col("document.id").alias(id_column),
            F.coalesce("first", "document")["id"].alias("representative_id"),
        )
        pairs = checkpoint_as_parquet(
            pairs.select("id_a", "id_b", "jaccard"), "similar-pairs"
        )
        return JaccardJoinResult(
            pairs, checkpoint_as_parquet(members, "similar-members")
        )


def _assign_classes(
    docs: DataFrame,
    forest: LshForest,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> DataFrame:
    """Return each row's ``document`` key, class representative (``head``) and ``n_links``."""
    with workspace(docs.sparkSession, "jaccard-join") as scratch:
        digests, nodes = _sketch_documents(
            docs, forest, id_column, text_column, scratch
        )
        tiles = _build_tiles(
            _select_texts(docs, id_column, text_column), nodes, block_bytes, scratch
        )
        edges = _search_tiles(
            tiles,
            partial(_summarize_tile, forest),
            "a bigint, b bigint, partners bigint",
        )
        edges = scratch.table(edges)
        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("partners").alias("partners")
        )
        link_counts = nodes.join(degrees, "node", "left").selectExpr(
            "digest", "node", "copies - 1 + zeroifnull(partners) AS n_links"
        )
        roots = replace_with_root(
            link_counts, find_component_roots(edges, scratch), "node"
        )
        classes = skew_join(
            roots, nodes.selectExpr("node", "first AS head"), ["node"], "inner"
        )
        classes = skew_join(digests, classes, ["digest"]).selectExpr(
            "document", "nvl(head, document) AS head", "zeroifnull(n_links) AS n_links"
        )
        return checkpoint_as_parquet(classes, "similarity-classes")


def _sketch_documents(
    docs: DataFrame,
    forest: LshForest,
    id_column: str,
    text_column: str,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest``, and one ``node`` per digest, numbered in ``first`` order."""
    forest.shortest_prefix()
    sketch_udf = make_sliced_udf(lambda: forest.sketch, SKETCH_TYPE)
    sketches = scratch.table(
        docs.select(
            document_key(docs, id_column, text_column),
            F.octet_length(text_column).alias("bytes"),
            F.when(
                F.isnotnull(text_column), sketch_udf(sanitize_text(text_column))
            ).alias("sketch"),
        ).select("document", "bytes", "sketch.*")
    )
    nodes = (
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("document").alias("first"),
            F.min_by("bytes", "document").alias("bytes"),
            F.first("stems").alias("stems"),
            F.count("*").alias("copies"),
        )
    )
    return sketches.select("document", "digest"), scratch.table(
        with_ordered_id(nodes, ["first"], "node")
    )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        document_key(docs, id_column, text_column), F.col(text_column).alias("text")
    )


def _split_candidate_documents(df: DataFrame, keys_df: DataFrame) -> list[DataFrame]:
    """Split rows whose ``document`` may be in ``keys_df`` from the rest, which need no shuffle."""
    key = F.xxhash64("document").alias("key")
    splits = split_by_bloom_filter(df.select("*", key), keys_df.select(key), "key")
    return [split.drop("key") for split in splits]


def _build_tiles(
    texts: DataFrame, nodes: DataFrame, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Replicate each node's text to every ``tile`` that pairs its ``block`` with a neighbor's."""
    postings = nodes.select("node", F.explode("stems").alias("stem"))
    stems = postings.groupBy("stem").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    collisions = scratch.table(
        skew_join(postings, stems.filter("size > 1"), ["stem"], "inner")
    )

    # Near-duplicates usually share the same lowest neighbor, so key the blocks on it.
    anchored = nodes.join(
        collisions.groupBy("node").agg(F.min("anchor").alias("anchor")), "node"
    )
    total_bytes = F.sum(F.greatest("bytes", F.lit(MIN_TEXT_BYTES)))
    block_counts = anchored.groupBy("anchor").agg(
        F.ceil(total_bytes / block_bytes).alias("parts")
    )
    node_blocks = scratch.table(
        skew_join(anchored, block_counts, ["anchor"], "inner").selectExpr(
            "node",
            "first AS document",
            "copies",
            "struct(anchor, pmod(xxhash64(digest), parts) AS part) AS block",
        )
    )

    stem_blocks = (
        collisions.join(node_blocks, "node")
        .selectExpr("stem", "block AS other")
        .distinct()
    )
    neighbor_blocks = skew_join(collisions, stem_blocks, ["stem"], "inner")
    routes = node_blocks.join(
        neighbor_blocks.groupBy("node").agg(F.collect_set("other").alias("others")),
        "node",
    )
    candidate_texts, _ = _split_candidate_documents(texts, node_blocks)
    return (
        candidate_texts.groupBy("document")
        .agg(F.first("text").alias("text"))
        .join(routes, "document")
        .withColumn("other", F.explode("others"))
        .withColumn("tile", F.sort_array(F.array("block", "other")))
        .withColumns(
            {"left": F.expr("block = tile[0]"), "right": F.expr("block = tile[1]")}
        )
        .select(
            "tile",
            "left",
            "right",
            "node",
            "copies",
            sanitize_text("text").alias("text"),
        )
    )


def _search_tiles(
    tiles: DataFrame, tile_func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Tiles are compute-heavy for their size, so AQE must not coalesce small shuffle partitions.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = tiles.repartition(num_partitions, "tile").groupBy("tile")
    return grouped.applyInArrow(lambda tile: tile_func(tile.sort_by("node")), schema)


def _find_tile_links(forest: LshForest, tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Find similar pairs across a tile's two blocks, which may be the same block."""
    pair_mask = np.outer(tile["left"].to_numpy(), tile["right"].to_numpy())
    return forest.search(
        tile["text"].combine_chunks(), np.triu(pair_mask | pair_mask.T, 1)
    )


def _build_pair_table(forest: LshForest, tile: pa.Table) -> pa.Table:
    a, b, jaccard = _find_tile_links(forest, tile)
    return pa.table(
        {"a": tile["node"].take(a), "b": tile["node"].take(b), "jaccard": jaccard}
    )


def _summarize_tile(forest: LshForest, tile: pa.Table) -> pa.Table:
    """Return each linked node's component root and count of similar rows within the tile."""
    a, b, _ = _find_tile_links(forest, tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.bincount(np.r_[a, b], copies[np.r_[b, a]], len(nodes)).astype(
        np.int64
    )
    roots = nodes[least_connected(len(nodes), a, b)]
    return pa.table({"a": nodes, "b": roots, "partners": match_counts}).filter(
        match_counts > 0
    )
