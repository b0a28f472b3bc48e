"""Queries on the history of processes and holders, and the relationships between them."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import events, holders, registry
from claimbook.sources.tables import TableFolder


def event_transition_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time between consecutive process events, by pair of event types."""
    return events.transition_times(TableFolder(spark, folder)["process_events"])


def holder_at_event(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the holder of its process as of the event date."""
    tables = TableFolder(spark, folder)
    return holders.holder_at_event(tables["process_events"], tables["process_holders"])


def holder_portfolio_by_year(
    spark: SparkSession, folder: str, first_year: int = 1975, last_year: int = 2023
) -> DataFrame:
    """Summarize the processes held, gained and lost by each holder as of each year end."""
    return holders.portfolio_by_year(
        TableFolder(spark, folder)["process_holders"], first_year, last_year
    )


def holder_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of holders linked by jointly held processes."""
    return holders.find_holder_networks(TableFolder(spark, folder)["process_holders"])


def holder_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Group holder records that refer to the same person or company."""
    return holders.resolve_identities(TableFolder(spark, folder)["holders"])


def process_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each process back through its splits to the original claim."""
    return registry.trace_ancestry(TableFolder(spark, folder)["process_registry"])
