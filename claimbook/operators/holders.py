"""Process holder history, co-holder networks and holder entity resolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimbook.functions.scalars import normalize_name, normalize_tax_id
from claimbook.operators.graphs import connected_components
from claimbook.operators.skew import Timeline, skew_join
from claimbook.storage.folders import checkpoint

HOLDER_LINK = "holder"

# Sentinel epoch days for an unbounded start and end; every valid date lies between them.
EVER_SINCE, FOR_EVER = -(2**40), 2**40

_HOLDING_KEY = ["process_id", "person_id"]


def get_holdings(links: DataFrame) -> DataFrame:
    """Return holder links with non-null keys, excluding representatives and lessees."""
    return links.filter(F.col("link_kind") == HOLDER_LINK).dropna(subset=_HOLDING_KEY)


def get_open_holdings(links: DataFrame) -> DataFrame:
    """Return the holdings without an end date."""
    return get_holdings(links).filter("end_date IS NULL")


def get_current_holders(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct (process, person) pairs with an open holding."""
    return get_open_holdings(links).select(*scope, *_HOLDING_KEY).distinct()


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[since, until)`` intervals per process and person.

    Window partitions have one row per distinct start, so the date range bounds their size
    regardless of duplicate links.
    """
    start_window = Window.partitionBy(*_HOLDING_KEY).orderBy("since")
    prev_max_end = F.max("until").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*_HOLDING_KEY, "since")
        .agg(F.max("until").alias("until"))
        .withColumn("after_gap", F.col("since") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(start_window))
        .groupBy(*_HOLDING_KEY, "stretch")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )


def portfolio_by_year(links: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count the processes held, gained and lost per person as of each year end."""
    # A link is active on 31 December from its start year (inclusive) to its end year (exclusive).
    intervals = (
        get_holdings(links)
        .filter("start_date IS NOT NULL")
        .selectExpr(
            *_HOLDING_KEY,
            f"greatest(year(start_date), {first_year - 1}) AS since",
            f"least(year(end_date), {last_year + 1}) AS until",
        )
        .filter("since < until")
    )
    year_window = Window.partitionBy("person_id").orderBy("year")
    return (
        _merge_intervals(intervals)
        .selectExpr(
            "person_id", "stack(2, since, 1, 0, until, 0, 1) AS (year, gained, lost)"
        )
        .groupBy("person_id", "year")
        .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
        .withColumn("held", F.sum(F.col("gained") - F.col("lost")).over(year_window))
        .withColumn(
            "steady_until", F.coalesce(F.lead("year").over(year_window) - 1, "year")
        )
        .withColumn("report_year", F.explode(F.sequence("year", "steady_until")))
        .selectExpr(
            "person_id",
            "report_year",
            "held",
            "if(report_year = year, gained, 0) AS gained",
            "if(report_year = year, lost, 0) AS lost",
        )
        .filter(f"report_year BETWEEN {first_year} AND {last_year} AND held + lost > 0")
    )


def holder_at_event(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the process's holder count and most recent active holder as of each event's date.

    Holders only change on days when a link starts or ends. The state is computed for those days
    and forward-filled to the events, which avoids joining events to links.
    """
    event_days = events.selectExpr(
        "process_id", "bigint(unix_date(date(event_ts))) AS day", "event_id"
    ).distinct()
    changes = checkpoint(_holder_changes(links))
    # Change rows have a null event_id, so they sort before events on the same day.
    timeline = Timeline(["process_id"], ["day", "event_id"])
    combined = timeline.slice(event_days.unionByName(changes, allowMissingColumns=True))
    return (
        timeline.last_before(combined, held=F.col("state"))
        .filter("event_id IS NOT NULL")
        .selectExpr(
            "event_id",
            "process_id",
            "zeroifnull(held.holder_count) AS holder_count",
            "held.person_id",
        )
    )


def _holder_changes(links: DataFrame) -> DataFrame:
    """Return each process's ``state`` as of every ``day`` on which a holding starts or ends."""
    intervals = checkpoint(
        get_holdings(links)
        .selectExpr(
            *_HOLDING_KEY,
            f"coalesce(unix_date(start_date), {EVER_SINCE}) AS since",
            f"coalesce(unix_date(end_date), {FOR_EVER}) AS until",
        )
        .filter("since < until")
        .distinct()
    )
    # One row per process and day, so the date range bounds the size of these window partitions.
    day_window = Window.partitionBy("process_id").orderBy("day")
    change_days = checkpoint(
        _merge_intervals(intervals)
        .selectExpr("process_id", "stack(2, since, 1, until, -1) AS (day, joined)")
        .union(intervals.selectExpr("process_id", "stack(2, since, 0, until, 0)"))
        .groupBy("process_id", "day")
        .agg(F.sum("joined").alias("joined"))
        .select(
            "process_id",
            "day",
            F.sum("joined").over(day_window).alias("holder_count"),
            (F.row_number().over(day_window) - 1).alias("position"),
            F.count("*").over(Window.partitionBy("process_id")).alias("positions"),
        )
    )
    return change_days.join(
        _get_latest_holders(intervals, change_days), ["process_id", "day"], "left"
    ).select("process_id", "day", F.struct("holder_count", "person_id").alias("state"))


def _get_latest_holders(intervals: DataFrame, change_days: DataFrame) -> DataFrame:
    """For each of ``change_days``, return the person whose active interval started last.

    An interval covers a range of positions in its process's change days. As in a segment tree, the
    range is split into aligned blocks of 1, 2, 4... positions, at most two of each size. Each block
    keeps its latest-starting interval, and each day takes the latest among the blocks containing it.
    """
    for bound_col, position_col in (("since", "low"), ("until", "high")):
        positions = change_days.selectExpr(
            "process_id", f"day AS {bound_col}", f"position AS {position_col}"
        )
        intervals = skew_join(intervals, positions, ["process_id", bound_col])
    block_key = ["process_id", "level", "block"]
    latest_per_block = (
        intervals.withColumn(
            "level", F.expr("explode(sequence(0, length(bin(high - low)) - 1))")
        )
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS head",
            "shiftright(high, level) - 1 AS tail",
        )
        .filter("head <= tail")
        .withColumn("block", F.expr("explode(array_distinct(array(head, tail)))"))
        .groupBy(*block_key)
        .agg(F.expr("min(struct(-since AS seniority, person_id))").alias("best"))
    )
    day_levels = change_days.selectExpr(
        "*", "explode(sequence(0, length(bin(positions - 1)) - 1)) AS level"
    )
    return (
        day_levels.withColumn("block", F.expr("shiftright(position, level)"))
        .join(latest_per_block, block_key)
        .groupBy("process_id", "day")
        .agg(F.min("best").getField("person_id").alias("person_id"))
    )


def _group_connected_persons(persons: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Add ``group_id`` (the lowest person id in the connected component) and ``group_size``.

    Persons who share a match key (``tie``) are linked to the lowest id among them, not pairwise.
    """
    hubs = match_keys.groupBy("tie").agg(
        F.min("person_id").alias("a"), F.count("*").alias("sharers")
    )
    edges = skew_join(match_keys, hubs.filter("sharers > 1"), ["tie"], "inner")
    components = connected_components(
        edges.selectExpr("a", "person_id AS b").filter("a != b")
    )
    labeled_persons = persons.join(
        components.withColumnRenamed("node", "person_id"), "person_id", "left"
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("members")
    )
    return skew_join(labeled_persons, component_stats, ["component"]).selectExpr(
        *persons.columns,
        "coalesce(lowest, person_id) AS group_id",
        "coalesce(members, 1) AS group_size",
    )


def find_holder_networks(links: DataFrame) -> DataFrame:
    """Group the current holders who are connected through jointly held processes."""
    match_keys = checkpoint(
        get_current_holders(links).withColumnRenamed("process_id", "tie")
    )
    members = checkpoint(
        _group_connected_persons(match_keys.select("person_id").distinct(), match_keys)
    )
    # All holders of a process are in the same network, so any one of them identifies it.
    holder_per_process = match_keys.groupBy("tie").agg(
        F.min("person_id").alias("person_id")
    )
    process_counts = (
        holder_per_process.groupBy("person_id")
        .count()
        .join(members, "person_id")
        .groupBy("group_id")
        .agg(F.sum("count").alias("network_processes"))
    )
    return skew_join(members, process_counts, ["group_id"]).selectExpr(
        "person_id",
        "group_id AS network_id",
        "group_size AS network_size",
        "network_processes",
    )


def resolve_identities(holders: DataFrame) -> DataFrame:
    """Group holder records into entities connected by matching normalized names or tax ids."""
    normalized = holders.select(
        "person_id",
        normalize_name("holder_name").alias("name"),
        normalize_tax_id("tax_id").alias("tax"),
    )
    match_keys = normalized.selectExpr(
        "person_id", "explode(array('name ' || name, 'tax ' || tax)) AS tie"
    )
    return _group_connected_persons(
        holders.select("person_id"), checkpoint(match_keys.dropna())
    ).selectExpr("person_id", "group_id AS entity_id", "group_size AS entity_size")
