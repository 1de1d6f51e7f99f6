"""Ingest order exports, casting money and integer columns and deriving each order's week."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillroll.functions.dates import is_malformed_date
from tillroll.operators.conform import cast_columns
from tillroll.operators.periods import add_period_start
from tillroll.schema import INTEGER_COLUMNS, MONEY, MONEY_COLUMNS, ORDER_COLUMNS
from tillroll.sources.csv_files import (
    SOURCE_FILE,
    SOURCE_HEADER,
    SOURCE_LINE,
    FileLines,
    CsvLayout,
    Paths,
)
from tillroll.sources.scratch import Scratch, materialise

# Flag added by `cast_order_lines`, true for rows with a malformed `dt`.
REJECTED_COLUMN = "source_rejected"


class LoadedOrders(NamedTuple):
    """Typed orders, and the source lines rejected for a malformed `dt`."""

    orders: DataFrame
    rejected: DataFrame


def build_order_layout(columns: Sequence[str] = ORDER_COLUMNS) -> CsvLayout:
    """Build the order CSV layout. Missing numeric columns default to 0, and all others to null."""
    return CsvLayout(columns, zero_if_absent=MONEY_COLUMNS + INTEGER_COLUMNS)


def cast_orders(raw_orders: DataFrame, *, strict: bool = False) -> DataFrame:
    """Cast the money and integer columns from strings, and add `period_start`.

    Unparseable numbers become null, missing numeric columns default to 0, and all other columns
    pass through. A malformed `dt` gives a null `period_start`, or fails the job if `strict`.
    """
    typed_orders = cast_columns(raw_orders, MONEY_COLUMNS, MONEY, absent_value=0)
    typed_orders = cast_columns(
        typed_orders, INTEGER_COLUMNS, IntegerType(), absent_value=0
    )
    return add_period_start(typed_orders, strict=strict)


def cast_order_lines(parsed_lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Cast parsed CSV lines to typed orders and flag rejected rows for `split_rejected`.

    Only rows with a malformed `dt` keep their source header and raw line.
    """
    typed_lines = cast_orders(parsed_lines, strict=strict).withColumn(
        REJECTED_COLUMN, is_malformed_date("dt")
    )
    return typed_lines.withColumns(
        {
            name: F.when(F.col(REJECTED_COLUMN), F.col(name))
            for name in (SOURCE_HEADER, SOURCE_LINE)
        }
    )


def split_rejected(
    typed_lines: DataFrame, source_column: str = SOURCE_FILE
) -> LoadedOrders:
    """Split `cast_order_lines` output into orders and rejected lines (with source and header)."""
    return LoadedOrders(
        orders=typed_lines.filter(~F.col(REJECTED_COLUMN)).drop(
            REJECTED_COLUMN, SOURCE_HEADER, SOURCE_LINE
        ),
        rejected=typed_lines.filter(REJECTED_COLUMN).select(
            source_column, SOURCE_HEADER, SOURCE_LINE
        ),
    )


def load_orders(
    spark: SparkSession,
    path: Paths,
    *,
    extra_columns: Sequence[str] | None = None,
    strict: bool = False,
    save_to: str | None = None,
) -> LoadedOrders:
    """Load CSV files as typed orders with a `source_file` column, using each file's own header.

    `extra_columns` lists columns beyond the twenty standard ones to pass through as strings. It
    defaults to all those found in any header. With `strict`, a malformed `dt` fails the job.

    The files are parsed once, and both results are read back from Parquet. It is written to
    `save_to`, which must not already exist, or by default to the shared checkpoint directory.
    """
    with Scratch(spark) as scratch:
        file_lines = FileLines.read(spark, path, scratch.keep)
        if extra_columns is None:
            extra_columns = sorted(set(file_lines.columns()) - set(ORDER_COLUMNS))
        parsed_lines = file_lines.cells(
            build_order_layout([*ORDER_COLUMNS, *extra_columns])
        )
        typed_lines = cast_order_lines(parsed_lines, strict=strict)
        if save_to is None:
            return split_rejected(materialise(typed_lines))
        typed_lines.write.parquet(save_to)
    return split_rejected(spark.read.schema(typed_lines.schema).parquet(save_to))
