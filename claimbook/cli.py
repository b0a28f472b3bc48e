"""Command-line interface with one subcommand per job, for a scheduler or ``spark-submit``."""

import argparse
import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimbook.jobs import ingest, ledger, rebuild, refresh, restore, tracking
from claimbook.plans import all_plans
from claimbook.session import session_builder
from claimbook.sources import jdbc
from claimbook.sources.landing import read_landed_runs
from claimbook.sources.tables import TableFolder
from claimbook.storage import backups, upkeep
from claimbook.storage.folders import checkpoint_as_parquet
from claimbook.storage.store import Release, Store
from claimbook.streaming import events, features, snapshots
from claimbook.streaming.runner import FileStreamSource

# Jobs whose only arguments are the snapshot runs and a store.
RUN_JOBS = {
    "backup": backups.back_up,
    "archive": refresh.archive_runs,
    "validate": ingest.validate_archives,
    "ingest": ingest.ingest_layers,
    "registry": tracking.update_registry,
    "history": tracking.update_history,
    "feed": tracking.update_change_feed,
    "defects": tracking.update_defects,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and output the release, lines or rows it returns."""
    options = _parser().parse_args(argv)
    result = options.command(session_builder().getOrCreate(), options)
    if isinstance(result, Release):
        print(
            f"{result.store.root} is at release {result.number}: {', '.join(sorted(result))}"
        )
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="command")

    def add_command(
        name: str, handler, *arg_names: str, help_from=None
    ) -> argparse.ArgumentParser:
        summary = (help_from or handler).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        return subparser

    rebuild_parser = add_command("rebuild", _run_rebuild, "input", "store")
    rebuild_parser.add_argument(
        "--date", type=date.fromisoformat, help="the date to stamp; default today"
    )
    rebuild_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )

    run_parsers = [add_command("refresh", _run_refresh, "input", "store")]
    run_parsers += [
        add_command(name, _run_job, "input", "store", help_from=job)
        for name, job in RUN_JOBS.items()
    ]
    for subparser in run_parsers:
        subparser.add_argument(
            "--landing", help="read snapshot files instead of the table of runs"
        )

    restore_parser = add_command("restore", _run_restore, "backup", "input", "store")
    restore_parser.add_argument(
        "--date", type=date.fromisoformat, help="the day to restore; default today"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("kind", choices=["snapshots", "features", "events"])
    for arg_name in ("inbox", "input", "store"):
        stream_parser.add_argument(arg_name)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '1 minute', say"
    )

    add_command("cluster", _run_cluster, "store")
    add_command("prune", _run_prune, "store", help_from=ledger.prune_old_loads)
    compact_parser = add_command("compact", _run_compact, "store", "table")
    compact_parser.add_argument(
        "--file-bytes", type=int, default=upkeep.TARGET_FILE_BYTES
    )

    unused_parser = add_command("unused", _list_unused_folders, "store")
    unused_parser.add_argument(
        "--keep", type=int, default=2, help="how many releases must stay readable"
    )

    push_parser = add_command("push", _push_tables, "store")
    push_parser.add_argument(
        "connection", help="a JSON file with url, schema and properties"
    )
    push_parser.add_argument("tables", nargs="+")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "plan", choices=sorted(all_plans()), metavar="plan", help="%(choices)s"
    )
    query_parser.add_argument("input")
    for subparser in (query_parser, add_command("show", _show_table, "store", "table")):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", help="write all rows to this new folder instead"
        )
    return parser


def _read_snapshot_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.landing:
        manifest_df = Store(spark, options.store).current().get("manifest")
        return checkpoint_as_parquet(
            read_landed_runs(spark, options.landing, manifest_df), "runs"
        )
    return TableFolder(spark, options.input)["snapshot_runs"]


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> Release:
    """Rebuild and publish everything from one complete export."""
    tables = TableFolder(spark, options.input, options.format)
    return rebuild.rebuild(tables, Store(spark, options.store), options.date)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> Release:
    """Load, audit, clean and publish the snapshots that changed."""
    static_tables = TableFolder(spark, options.input)
    return refresh.refresh(
        _read_snapshot_runs(spark, options), Store(spark, options.store), static_tables
    )


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> Release:
    """Restore the cadastre as of a date from a backup; the input folder has the static tables."""
    backup = Store(spark, options.backup).current()
    static_tables = TableFolder(spark, options.input)
    return restore.restore_as_of(
        backup, Store(spark, options.store), static_tables, options.date
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> Release:
    return RUN_JOBS[options.name](
        _read_snapshot_runs(spark, options), Store(spark, options.store)
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> Release:
    """Process new files in an inbox as a stream; the input folder has the static tables."""
    inbox = FileStreamSource(spark, options.inbox)
    static_tables = TableFolder(spark, options.input)
    store = Store(spark, options.store)
    trigger_interval = options.every
    if options.kind == "snapshots":
        active_queries = [
            snapshots.keep_sources_published(
                inbox, store, static_tables, trigger_interval
            )
        ]
    elif options.kind == "features":
        active_queries = [
            features.keep_clean_features(
                inbox, store, static_tables["process_registry"], trigger_interval
            ),
            features.sort_out_shapes(inbox, store, trigger_interval),
        ]
    else:
        active_queries = [
            events.keep_monthly_counts(inbox, store, trigger_interval),
            events.set_aside_incomplete(inbox, store, trigger_interval),
            events.keep_process_status(
                inbox, store, static_tables["code_lists"], trigger_interval
            ),
        ]
    # Poll each query in turn so that a failure in any of them fails the command.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
    return store.current()


def _run_cluster(spark: SparkSession, options: argparse.Namespace) -> Release:
    """Rewrite the tables of a store in key order."""
    return upkeep.cluster_tables(Store(spark, options.store))


def _run_prune(spark: SparkSession, options: argparse.Namespace) -> Release:
    return ledger.prune_old_loads(Store(spark, options.store))


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> Release:
    """Rewrite one table of a store into fewer, larger files."""
    store = Store(spark, options.store)
    upkeep.compact(store, options.table, options.file_bytes)
    return store.current()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of tables."""
    return all_plans()[options.plan](spark, options.input)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read a published table, filtering load-scoped tables to each source's latest load."""
    return _read_published_table(Store(spark, options.store).current(), options.table)


def _push_tables(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    """Replace the rows of database tables with those of the published tables of the same names."""
    release = Store(spark, options.store).current()
    # Read the connection settings from a file to keep the password off the command line.
    database = jdbc.Database(**json.loads(Path(options.connection).read_text()))
    jdbc.replace_tables(
        database,
        {name: _read_published_table(release, name) for name in options.tables},
    )
    return [f"loaded {database.qualified(name)}" for name in options.tables]


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    """List folders left by old versions and aborted jobs that can be deleted."""
    return Store(spark, options.store).unused_folders(options.keep)


def _read_published_table(release: Release, name: str) -> DataFrame:
    if name not in release:
        raise SystemExit(f"{release.store.root} has no table {name}")
    is_load_scoped = "sources" in release and name in refresh.LOAD_TABLES
    return ledger.published(release, name) if is_load_scoped else release[name]
