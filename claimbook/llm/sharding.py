"""Stratified sharding: each shard matches the source distribution of the corpus.

Rows are shuffled by a seeded hash and ranked within each source. Sorting all rows by fractional
rank (rank divided by source size) interleaves the sources evenly, and the result is split into
shards. Both sorts are range-partitioned, so no task holds a whole source or a whole shard.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import unpack_rows, workspace
from claimbook.operators.skew import skew_join, numbered


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, source_column: str = "source"
) -> DataFrame:
    """Add zero-based, contiguous ``shard`` and ``slot`` indices to every row.

    Shard sizes differ by at most one row. Source proportions hold for any contiguous range of a
    shard, not just the whole shard. Null is treated as a separate source. The shuffle hashes all
    columns, so the result is independent of input order, and duplicate rows each get their own
    slot. All columns go through two sorts, so pass keys rather than full texts.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with workspace(df.sparkSession, "shards") as scratch:
        hashed = scratch.table(
            df.select(
                F.struct("*").alias("row"),
                F.struct(F.col(source_column).alias("name")).alias("source"),
                F.xxhash64(F.lit(seed), F.to_json(F.struct("*"))).alias("lot"),
                F.monotonically_increasing_id().alias("arrival"),
            )
        )
        shuffled = numbered(hashed, ["source", "lot", "arrival"], "place")
        source_stats = shuffled.groupBy("source").agg(
            F.min("place").alias("first_place"), F.count("*").alias("size")
        )
        # Give each source a pseudorandom offset so small sources don't cluster in the middle.
        offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 11) / 2**53
        fractional_rank = (F.col("place") - F.col("first_place") + offset) / F.col(
            "size"
        )
        ranked = skew_join(shuffled, source_stats, ["source"], "inner")
        ranked = ranked.select("row", "place", fractional_rank.alias("fraction"))
        interleaved = numbered(ranked, ["fraction", "place"], "position")
        total = hashed.count()
    shard = f"position * {num_shards} DIV {max(total, 1)}"
    slot = f"position - (({shard}) * {total} + {num_shards - 1}) DIV {num_shards}"
    return unpack_rows(
        interleaved, {"shard": F.expr(shard).cast("int"), "slot": F.expr(slot)}
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    source_column: str = "source",
) -> None:
    """Write all rows to new Parquet partitions ``<path>/shard=<n>``, sorted by ``slot``.

    Shards are assigned using row digests, so the texts are only shuffled to join them to their
    assignments and for the final sort.
    """
    keyed = docs.select(
        F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest"),
        F.col(source_column).alias("source"),
        F.struct("*").alias("row"),
    )
    assignments = assign_shards(keyed.drop("row"), num_shards, seed)
    distinct_docs = keyed.groupBy("digest").agg(F.first("row").alias("row"))
    sharded = skew_join(assignments, distinct_docs, ["digest"], "inner")
    sharded = unpack_rows(sharded, {name: F.col(name) for name in ("shard", "slot")})
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
