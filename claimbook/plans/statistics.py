"""Statistics for the loaded and cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import cleaning, statistics
from claimbook.sources.tables import TableFolder
from claimbook.storage.store import Store

# Join and grouping keys to check for skew.
KEY_COLUMNS = {
    "process_events": ("process_id", "event_type_id"),
    "process_holders": ("person_id",),
    "process_substances": ("substance_id",),
    "active_areas": ("process_id",),
}


def table_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the clean table together with an exact profile of its columns."""
    draft = Store.at(spark, output, "clean").draft()
    cleaned = draft.replace(
        "clean_features", cleaning.clean(TableFolder(spark, folder))
    )
    profile = draft.replace(
        "clean_features_statistics", statistics.profile_columns(cleaned)
    )
    draft.publish()
    return profile


def approx_distinct_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write approximate distinct counts for every non-geometry column of the nine layers."""
    estimates = statistics.estimate_distinct_counts(TableFolder(spark, folder))
    return Store.at(spark, output, "statistics").replace("layer_statistics", estimates)


def approx_area_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate claim area percentiles per layer, for histograms and map legends."""
    return statistics.area_percentiles(
        cleaning.union_area_layers(TableFolder(spark, folder))
    )


def approx_frequent_keys(
    spark: SparkSession, folder: str, min_support: float = 0.01
) -> DataFrame:
    """Find key column values with a relative frequency of at least ``min_support``."""
    return statistics.find_frequent_values(
        TableFolder(spark, folder), KEY_COLUMNS, min_support
    )


def approx_processes_by_period(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches; estimate distinct processes with events by month, year and total."""
    sketches = statistics.monthly_process_sketches(
        TableFolder(spark, folder)["process_events"]
    )
    stored = Store.at(spark, output, "statistics").replace(
        "monthly_process_sketches", sketches
    )
    return statistics.estimate_processes_by_period(stored)
