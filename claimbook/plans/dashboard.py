"""Dashboard queries: data marts, chart aggregates and the reference date shown on the cards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimbook.jobs import rebuild
from claimbook.operators import cards, charts, cleaning, marts
from claimbook.schemas import BOUNDS
from claimbook.sources.tables import TableFolder
from claimbook.storage.folders import checkpoint_as_parquet
from claimbook.storage.store import Store


def _publish_mart(name: str, mart: DataFrame, output: str | None) -> DataFrame:
    return Store.at(mart.sparkSession, output, "marts").replace(
        name, mart, order=["process_id"]
    )


def full_rebuild(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Rebuild and publish all tables from one export, and return totals for each."""
    release = rebuild.rebuild(
        TableFolder(spark, folder), Store.at(spark, output, "rebuild"), run_date
    )
    return rebuild.compute_table_totals(release)


def cadastre_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the cadastre mart used by the charts: one row per process."""
    tables = TableFolder(spark, folder)
    return _publish_mart(
        "cadastre_mart",
        marts.cadastre_mart(tables, cleaning.load_retained_features(tables)),
        output,
    )


def process_event_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the event mart used by the charts: one row per event."""
    return _publish_mart(
        "process_event_mart",
        marts.process_event_mart(TableFolder(spark, folder)),
        output,
    )


def active_map_mart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the map mart (one row per cleaned feature) and return it without geometry columns."""
    tables = TableFolder(spark, folder)
    mart = marts.active_map_mart(
        tables, checkpoint_as_parquet(cleaning.clean(tables), "clean")
    )
    return _publish_mart("active_map_mart", mart, output).drop("shape", *BOUNDS)


def reference_date_stamp(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Set the reference date on the stored cards to ``as_of``, which defaults to today.

    If the store has no ``code_lists`` table yet, it is seeded from ``folder``.
    """
    store = Store.at(spark, output, "cards")
    release = store.current()
    code_lists = (release if "code_lists" in release else TableFolder(spark, folder))[
        "code_lists"
    ]
    updated = store.replace("code_lists", cards.set_card_dates(code_lists, as_of))
    return updated.filter(cards.is_card()).select(
        "code_id", "code_label", "reference_date"
    )


def cadastre_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active processes and area by office, phase and filing year, with all subtotals."""
    tables = TableFolder(spark, folder)
    return charts.cadastre_rollup(
        tables["process_registry"], cleaning.load_retained_features(tables)
    )


def substance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active processes and area by state and mineral."""
    tables = TableFolder(spark, folder)
    return charts.substance_summary(tables, cleaning.load_retained_features(tables))


def top_holders_by_state(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return the top holders in each state, ranked by active claim area."""
    tables = TableFolder(spark, folder)
    return charts.top_holders_by_state(
        tables, cleaning.load_retained_features(tables), top_n
    )
