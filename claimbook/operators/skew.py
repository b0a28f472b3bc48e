"""Joins and running aggregates that stay parallel when keys are heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.storage.folders import checkpoint, checkpoint_as_parquet

SLICE_COLUMN = "slice_no"
MAX_BROADCAST_BYTES = 8 << 20


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, splitting hot keys in ``df`` across multiple tasks.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small, and otherwise splits
    skewed partitions. However, it only splits a join whose sides both come directly from a shuffle
    and whose output partitioning is not reused, which excludes the common case of a table just
    grouped by the join key. An extra join column derived from the key restores both conditions.
    """
    key_hash = F.hash(F.col(keys[-1]).cast("string"))
    left = df.withColumn("key_echo", key_hash)
    right = lookup_df.withColumn("key_echo", key_hash)
    return left.join(right, [*keys, "key_echo"], how).drop("key_echo")


def salted_semi_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Semi-join a materialized ``df`` with ``lookup_df``, for cases where AQE can't split hot keys.

    Rows are salted by ``id_cols``. The lookup table is not replicated for every salt: it is joined
    only with the distinct (key, salt) pairs present in ``df``.
    """
    salted = _with_salt(df, id_cols)
    matched_keys = (
        salted.select(*keys, "salt").distinct().join(lookup_df, list(keys), "semi")
    )
    return salted.join(matched_keys, [*keys, "salt"], "semi").select(*df.columns)


def skew_join_and_cluster(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Combine ``skew_join`` and ``cluster_by_keys``, shuffling the materialized ``df`` only once.

    Lookup rows may be large, so they are copied onto their matches only after that shuffle. One
    copy is shuffled per salted group (at most one per partition) and sorted first in the group.
    """
    salted = _with_salt(df, id_cols)
    salted_keys = [*keys, "salt"]
    values = F.struct(*(column for column in lookup_df.columns if column not in keys))
    salted_lookup = skew_join(
        salted.select(*salted_keys).distinct(), lookup_df, keys, "inner"
    )
    salted_lookup = salted_lookup.select(*salted_keys, values.alias("found"))
    fill_window = (
        Window.partitionBy(*salted_keys)
        .orderBy("is_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.unionByName(salted_lookup, allowMissingColumns=True)
        .withColumn("is_row", F.isnull("found"))
        .repartitionByRange(*salted_keys)
        .withColumn("found", F.first("found").over(fill_window))
        .filter("is_row")
        .select(*df.columns, "found.*")
        .sortWithinPartitions(*keys)
    )


def _with_salt(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", F.pmod(F.xxhash64(*id_cols), F.lit(num_partitions)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``MAX_BROADCAST_BYTES``."""
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the group limit in each task before the shuffle, so hot groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def cluster_by_keys(
    df: DataFrame, *keys: Column | str, ranges: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that each output file covers its own sorted key range.

    The input partition id breaks ties, which lets a hot key span multiple files. ``ranges`` sets
    the partition count; by default Spark derives it from the compressed size of the rows.
    """
    partition_cols = (*keys, F.spark_partition_id())
    partitioned = (
        df.repartitionByRange(ranges, *partition_cols)
        if ranges
        else df.repartitionByRange(*partition_cols)
    )
    return partitioned.sortWithinPartitions(*keys)


def repartition_if_small(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores before expensive work if its source has few partitions.

    ``source_df`` defaults to ``df``. Nothing is shuffled if it has at least one partition per core.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(num_cores) if num_partitions < num_cores else df


def with_ordered_id(
    df: DataFrame, order: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add a non-consecutive ``id_col`` that increases monotonically with ``order``.

    Materialize the result before use: range bounds are sampled, so ids change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(id_col, F.monotonically_increasing_id())


def numbered(df: DataFrame, order: Sequence[Column | str], index_col: str) -> DataFrame:
    """Add a consecutive, zero-based ``index_col`` following ``order``, shuffling the rows once.

    Rows are numbered within sorted range partitions, then offset by the row counts of preceding
    partitions. The offsets table has one row per partition.
    """
    indexed = with_ordered_id(df, order, index_col).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    indexed = checkpoint_as_parquet(indexed, "numbered")
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        indexed.groupBy(SLICE_COLUMN)
        .agg(F.count("*").alias("size"), F.min(index_col).alias("start"))
        .select(
            SLICE_COLUMN,
            (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("start")).alias(
                "shift"
            ),
        )
    )
    return (
        indexed.join(F.broadcast(offsets), SLICE_COLUMN)
        .withColumn(index_col, F.col(index_col) + F.col("shift"))
        .drop(*offsets.columns)
    )


class Timeline:
    """Compute running aggregates per key without putting a whole key in one window partition.

    ``slice`` range-partitions the table into slices of similar size, so a hot key spans many of
    them. Windows run within each slice, and results from the key's preceding slices are carried
    forward from one summary row per slice. ``order`` must be unique within each key.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the slice number. Range bounds are sampled, so the result is checkpointed."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        sliced = checkpoint(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
        # With a single slice, a literal lets the optimizer eliminate the carry-forward join.
        return (
            sliced
            if sliced.rdd.getNumPartitions() > 1
            else sliced.withColumn(SLICE_COLUMN, F.lit(0))
        )

    def last_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its last non-null value in the key's preceding rows."""
        sort_key = F.struct(*self.order)
        return self._running(
            sliced,
            values,
            summarize=lambda value: F.max_by(
                value, F.when(value.isNotNull(), sort_key)
            ),
            accumulate=lambda value: F.last(value, ignorenulls=True),
            combine=F.coalesce,
        )

    def sum_before(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add a column per keyword with its sum over the key's preceding rows."""
        return self._running(
            sliced,
            values,
            summarize=F.sum,
            accumulate=F.sum,
            combine=lambda local_sum, carried_sum: F.zeroifnull(local_sum)
            + F.zeroifnull(carried_sum),
        )

    def _running(
        self,
        sliced: DataFrame,
        values: dict[str, Column],
        summarize: Callable,
        accumulate: Callable,
        combine: Callable,
    ) -> DataFrame:
        slice_keys = [*self.keys, SLICE_COLUMN]
        preceding_frame = (Window.unboundedPreceding, -1)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        row_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(*self.order)
            .rowsBetween(*preceding_frame)
        )
        carry_cols = [
            accumulate(name)
            .over(slice_window.rowsBetween(*preceding_frame))
            .alias(name)
            for name in values
        ]
        # At most one row per slice, since only a slice's first key can start in an earlier slice.
        carry_df = (
            sliced.groupBy(*slice_keys)
            .agg(*(summarize(value).alias(name) for name, value in values.items()))
            .select(
                F.struct(*slice_keys).alias("carry_to"),
                F.struct(*carry_cols).alias("carried"),
                F.row_number().over(slice_window).alias("nth_slice"),
            )
            .filter(f"{SLICE_COLUMN} > 0 AND nth_slice > 1")
        )
        return (
            sliced.withColumns(
                {
                    name: accumulate(value).over(row_window)
                    for name, value in values.items()
                }
            )
            .join(
                F.broadcast(carry_df),
                F.struct(*slice_keys) == F.col("carry_to"),
                "left",
            )
            .withColumns({name: combine(name, f"carried.{name}") for name in values})
            .drop(*carry_df.columns)
        )
