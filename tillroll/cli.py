"""Command-line interface. Each command is a thin wrapper around a job, stream or named query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.catalog import get_named_queries
from tillroll.jobs import (
    csv_summary,
    ingest,
    journal,
    merge,
    order_store,
    publish,
    release,
    repair,
    validate,
)
from tillroll.plans.summary import PAGE_ROWS
from tillroll.session import build_session
from tillroll.sources.store import Store
from tillroll.streaming import dedup, hourly, overdue, spells, totals
from tillroll.streaming.sink import build_file_stream_reader
from tillroll.streaming.summary import watch_order_files

Arguments = argparse.Namespace

STREAMS = {
    "first-rows": dedup.pass_first_rows,
    "weekly-totals": totals.track_weekly_totals,
    "hourly-counts": hourly.count_changes_by_hour,
    "overdue-orders": overdue.alert_on_overdue_orders,
    "spells": spells.track_spells,
}


def _summary(spark: SparkSession, args: Arguments) -> None:
    """Summarise order CSV files per customer and week, and print the first rows."""
    result = csv_summary.summarise_files(
        spark, args.input, args.store, strict=args.strict, print_rows=args.rows
    )
    print(f"Lines set aside for a malformed dt: {result.rejected.count()}")


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Watch a directory of CSV files and update the weekly summary as new files arrive."""
    watch_order_files(
        Store(spark, args.store), args.input, interval=args.every
    ).awaitTermination()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a directory of Parquet files."""
    stream_df = (
        build_file_stream_reader(spark)
        .schema(spark.read.parquet(args.input).schema)
        .parquet(args.input)
    )
    start_stream = STREAMS[args.job]
    options = {"buckets": args.buckets} if args.buckets else {}
    if not options.keys() <= inspect.signature(start_stream).parameters.keys():
        raise SystemExit(f"{args.job} has no buckets")
    start_stream(
        Store(spark, args.store), stream_df, interval=args.every, **options
    ).awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the weekly summary of typed orders in full, or backfill a range of weeks."""
    store = Store(spark, args.store)
    orders = spark.read.parquet(args.input)
    if args.weeks:
        publish.backfill_summary(store, orders, *args.weeks)
    else:
        publish.publish_summary(store, orders)
    publish.summarize_stored_weeks(store).orderBy(F.desc("dt")).show(PAGE_ROWS)


def _create(spark: SparkSession, args: Arguments) -> None:
    """Create an order store and its summary from typed orders."""
    orders = spark.read.parquet(args.input)
    store = Store(spark, args.store)
    order_store.create_store(
        store, order_store.with_string_order_id(orders), buckets=args.buckets
    )


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Apply a delivery of raw staged orders to an order store, unless already applied."""
    staged_df = spark.read.parquet(args.input)
    is_new = order_store.apply_delivery(
        Store(spark, args.store), args.name or args.input, staged_df
    )
    print("Applied" if is_new else "Already applied")


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a change feed into an order store and update its summary."""
    merge.merge_changes(Store(spark, args.store), spark.read.parquet(args.input))


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a table of delivered files, deduplicating resent and superseded files."""
    store = Store(spark, args.store)
    ingest.ingest_deliveries(store, spark.read.parquet(args.input), args.extra_columns)
    store.read(ingest.LEDGER).groupBy("status").count().orderBy("status").show()


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Split raw staged orders into typed and quarantined rows, and print error counts."""
    store = Store(spark, args.store)
    validate.validate_export(store, spark.read.parquet(args.input))
    error_counts = (
        validate.build_error_report(store).groupBy("column_name", "fault").count()
    )
    error_counts.orderBy("column_name", "fault").show(truncate=False)


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Copy typed orders, normalising spellings and imputing gaps, and print change counts."""
    store = Store(spark, args.store)
    repair.repair_orders(store, spark.read.parquet(args.input))
    store.read(repair.REPAIR_LOG).groupBy("column_name").count().orderBy(
        "column_name"
    ).show()


def _close(spark: SparkSession, args: Arguments) -> None:
    """Post the open weeks of a change feed to the sales journal."""
    opening_df = spark.read.parquet(args.opening)
    changes_df = spark.read.parquet(args.changes)
    journal.close_weeks(Store(spark, args.store), opening_df, changes_df, args.through)


def _release(spark: SparkSession, args: Arguments) -> None:
    """Publish weekly sales for groups meeting the account threshold; print what was suppressed."""
    store = Store(spark, args.store)
    release.release_sales(
        store, spark.read.parquet(args.input), min_accounts=args.min_accounts
    )
    store.read(release.WITHHELD).show()


def _show(spark: SparkSession, args: Arguments) -> None:
    """List the tables in a store, or print rows from one table."""
    snapshot = Store(spark, args.store).snapshot()
    tables = {table.name: table for table in snapshot.tables()}
    if args.table is None:
        print("\n".join(tables))
    elif args.table in tables:
        snapshot.read(tables[args.table]).show(args.rows, truncate=False)
    else:
        raise SystemExit(f"{args.store} has no table {args.table}")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a store's data files and list its unreferenced directories."""
    store = Store(spark, args.store)
    with store.transaction() as txn:
        for table in txn.tables():
            txn.compact(table)
    print("\n".join(store.unused_folders()))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data directory, and print the result or write it as Parquet."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _list_queries() -> None:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Jobs on retail orders."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help=_list_queries.__doc__)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    rows_kwargs = {"type": int, "default": PAGE_ROWS, "help": "how many rows to print"}
    interval_kwargs = {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '5 minutes'; else stop when done",
    }

    summary_parser = add_command("summary", _summary, "input")
    summary_parser.add_argument(
        "--store", help="where to keep the summary and the rejected lines"
    )
    summary_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed dt"
    )
    summary_parser.add_argument("--rows", **rows_kwargs)
    add_command("watch", _watch, "input", "store").add_argument(
        "--every", **interval_kwargs
    )
    stream_parser = add_command("stream", _stream, "input", "store")
    stream_parser.add_argument("--job", choices=STREAMS, required=True)
    stream_parser.add_argument("--every", **interval_kwargs)
    stream_parser.add_argument(
        "--buckets", type=int, help="parts of each week, for a new store"
    )
    add_command("publish", _publish, "input", "store").add_argument(
        "--weeks",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="backfill only",
    )
    add_command("create", _create, "input", "store").add_argument(
        "--buckets",
        type=int,
        help="parts of each week; by default one per 50 million orders",
    )
    add_command("deliver", _deliver, "input", "store").add_argument(
        "--name", help="what identifies the delivery; by default its path"
    )
    add_command("merge", _merge, "input", "store")
    add_command("ingest", _ingest, "input", "store").add_argument(
        "--extra-columns", nargs="*", default=[], help="further columns to keep as text"
    )
    add_command("validate", _validate, "input", "store")
    add_command("repair", _repair, "input", "store")
    add_command("close", _close, "opening", "changes", "store").add_argument(
        "--through",
        type=date.fromisoformat,
        help="leave the weeks after this day's open",
    )
    add_command("release", _release, "input", "store").add_argument(
        "--min-accounts", type=int, default=release.MIN_ACCOUNTS
    )
    show_parser = add_command("show", _show, "store")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--rows", **rows_kwargs)
    add_command("compact", _compact, "store")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    query_parser.add_argument("--rows", **rows_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command on the given SparkSession, creating one if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _list_queries()
    elif spark is not None:
        args.run(spark, args)
    else:
        with build_session(args.master) as session:
            args.run(session, args)
