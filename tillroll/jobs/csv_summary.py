"""End-to-end batch job that builds the weekly summary from a directory of order CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.summary import INPUT_COLUMNS, PAGE_ROWS, get_first_page, summarise
from tillroll.sources.csv_files import FileLines, Paths
from tillroll.sources.orders import (
    LoadedOrders,
    build_order_layout,
    split_rejected,
    cast_order_lines,
)
from tillroll.sources.scratch import Scratch
from tillroll.sources.store import Store, Table, create_temp_store

SUMMARY = Table("summary")
REJECTED_LINES = Table("rejected_lines")

SUMMARY_LAYOUT = build_order_layout(INPUT_COLUMNS)


class SummaryResult(NamedTuple):
    """The weekly summary and the input lines rejected for a malformed `dt`."""

    summary: DataFrame
    rejected: DataFrame


def parse_and_materialize(
    scratch: Scratch, raw_df: DataFrame, *, strict: bool = False
) -> LoadedOrders:
    """Cast the raw `SUMMARY_LAYOUT` columns and materialise the result for reuse downstream."""
    orders, rejected = split_rejected(
        scratch.keep(cast_order_lines(raw_df, strict=strict))
    )
    return LoadedOrders(orders.select(*INPUT_COLUMNS), rejected)


def summarise_files(
    spark: SparkSession,
    path: Paths,
    output_path: str | None = None,
    *,
    strict: bool = False,
    print_rows: int = PAGE_ROWS,
) -> SummaryResult:
    """Parse the CSV files at `path`, write their weekly summary and print its first rows.

    The summary and rejected lines overwrite any previous results in the store at `output_path`,
    which defaults to a new store in the shared scratch directory. With `strict`, a malformed `dt`
    fails the job and nothing is committed.
    """
    store = (
        Store(spark, output_path)
        if output_path
        else create_temp_store(spark, "summary")
    )
    with store.transaction() as txn:
        raw_df = FileLines.read(spark, path, txn.scratch.keep).cells(SUMMARY_LAYOUT)
        orders, rejected = parse_and_materialize(txn.scratch, raw_df, strict=strict)
        txn.replace(REJECTED_LINES, rejected)
        txn.replace(SUMMARY, summarise(orders))

    result = SummaryResult(txn.read(SUMMARY), txn.read(REJECTED_LINES))
    if print_rows:
        get_first_page(result.summary, print_rows).show(print_rows, truncate=False)
    return result
