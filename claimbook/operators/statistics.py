"""Table statistics: exact profiles and single-scan estimates from mergeable sketches."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.functions.scalars import is_finite, total
from claimbook.schemas import LAYERS
from claimbook.sources.tables import Tables

# Columns of the clean table that are profiled exactly.
FEATURE_COLUMNS = ("layer_no", "fid", "process_id", "area_ha")

# Log2 of the distinct-count sketch size, chosen for a standard error below 1 percent.
SKETCH_BITS = 14

# The rank error of a percentile is at most value_count / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# The error of a frequent-value count is at most 3.5 * value_count / TRACKED_VALUES.
TRACKED_VALUES = 4_096


def profile_columns(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute exact counts and min/max of numeric and string columns, one row per column."""
    string_columns = {column for column, dtype in df.dtypes if dtype == "string"}
    # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
    stack_args = ", ".join(
        (
            f"'{c}', {c}, double(NULL), {c}"
            if c in string_columns
            else f"'{c}', string({c} + 0), double({c}), NULL"
        )
        for c in columns
    )
    # A zero-weight row of nulls ensures an empty table still yields one row per column.
    placeholder_row = df.sparkSession.sql("SELECT 0 AS weight")
    weighted = df.selectExpr(*columns, "1 AS weight").unionByName(
        placeholder_row, allowMissingColumns=True
    )
    weight = F.col("weight")
    is_not_null = F.isnotnull("value")
    return (
        weighted.selectExpr(
            "weight",
            f"stack({len(columns)}, {stack_args}) AS (column_name, value, number, text)",
        )
        .groupBy("column_name", "value", "number", "text")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("column_name")
        .agg(
            F.sum(weight).alias("row_count"),
            total(F.when(~is_not_null, weight)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.when(is_not_null, weight).otherwise(0)).alias("top_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("text").cast("string").alias("min_text"),
            F.max("text").cast("string").alias("max_text"),
        )
    )


def estimate_distinct_counts(
    tables: Tables, table_names: Iterable[str] = LAYERS
) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column except ``shape``."""

    def build_counts_expr(column: str) -> str:
        # Hash each value first: HLL sketches ignore empty strings and support few input types.
        hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"""named_struct(
            'column_name', '{column}',
            'row_count', count(*),
            'null_count', count(*) - count({column}),
            'distinct_estimate', hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS})))"""

    columns = {name: [c for c in LAYERS[name] if c != "shape"] for name in table_names}
    return _summarize_columns(tables, columns, build_counts_expr)


def find_frequent_values(
    tables: Tables, columns: Mapping[str, Sequence[str]], min_support: float
) -> DataFrame:
    """Find every value that makes up at least ``min_support`` of a column's non-null values.

    The result may include false positives, but none below half of ``min_support``.
    """
    threshold = 0.75 * min_support
    top_k = int(2 / min_support)
    max_tracked = max(TRACKED_VALUES, int(16 / min_support))

    def build_top_k_expr(column: str) -> str:
        return f"""named_struct(
            'column_name', '{column}',
            'value_count', count({column}),
            'top', approx_top_k(string({column}), {top_k}, {max_tracked})
                FILTER (WHERE {column} IS NOT NULL))"""

    return (
        _summarize_columns(tables, columns, build_top_k_expr)
        .selectExpr("*", "inline(top) AS (key_value, count_estimate)")
        .filter(F.col("count_estimate") >= threshold * F.col("value_count"))
        .select(
            "table_name", "column_name", "key_value", "value_count", "count_estimate"
        )
    )


def _summarize_columns(
    tables: Tables, columns: Mapping[str, Sequence[str]], build_expr
) -> DataFrame:
    """Return one summary row per table and column, scanning each table once."""
    summaries = (
        tables[table_name]
        .selectExpr(f"array({', '.join(map(build_expr, column_names))}) AS summaries")
        .selectExpr(f"'{table_name}' AS table_name", "inline(summaries)")
        for table_name, column_names in columns.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def area_percentiles(features: DataFrame) -> DataFrame:
    """Estimate percentiles 0 to 100 of finite declared areas per layer; min and max are exact."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in range(1, 100))
    approx_expr = (
        f"percentile_approx(area_ha, array({fractions}), {PERCENTILE_ACCURACY})"
    )
    return (
        features.filter(is_finite("area_ha"))
        .groupBy("layer_no")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(
                f"concat(array(min(area_ha)), {approx_expr}, array(max(area_ha)))"
            ).alias("bounds"),
        )
        .selectExpr("*", "posexplode(bounds) AS (percentile_no, bound_ha)")
        .select("layer_no", "percentile_no", "value_count", "bound_ha")
    )


def monthly_process_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a theta sketch of process IDs for each month.

    A theta sketch keeps the smallest hashes, so order, duplicates and partitioning don't affect it.
    """
    return (
        events.dropna(subset=["process_id", "event_ts"])
        .groupBy(F.trunc(F.col("event_ts").cast("date"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"theta_sketch_agg(xxhash64(process_id), {SKETCH_BITS})").alias(
                "sketch"
            ),
        )
    )


def estimate_processes_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct processes per month, per year and for 'all'."""
    periods = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    return _merge_monthly_sketches(
        sketches.withColumn("period_name", F.explode(F.expr(periods))), "period_name"
    )


def estimate_processes_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Merge monthly sketches to estimate distinct processes in an inclusive 'YYYY-MM' range."""
    month = F.date_format("month_start", "yyyy-MM")
    return _merge_monthly_sketches(
        sketches.filter(month.between(first_month, last_month))
    )


def _merge_monthly_sketches(sketches: DataFrame, *group_keys: str) -> DataFrame:
    estimate = F.expr(f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_BITS}))")
    return sketches.groupBy(*group_keys).agg(
        total("row_count").alias("row_count"), estimate.alias("process_estimate")
    )
