"""Aggregate expressions that can be combined in a single `groupBy().agg()`.

Each uses a fixed-size buffer and is partially aggregated before the shuffle, so groups can be
arbitrarily large. The mode needs unbounded state and is implemented as an operator instead: see
`tillroll.operators.modes`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.schema import MONEY_SUM_TYPE

ResultType = DataType | str | None


def _try_cast(value: Column, result_type: ResultType) -> Column:
    return value if result_type is None else value.try_cast(result_type)


def sum_of(column: ColumnOrName, result_type: ResultType = None) -> Column:
    """Sum the non-null values. Return null if there are none or the result overflows."""
    return _try_cast(F.try_sum(as_column(column)), result_type)


def mean_of(column: ColumnOrName, result_type: ResultType = None) -> Column:
    """Average the non-null values. Return null if there are none or the result overflows."""
    return _try_cast(F.avg(as_column(column)), result_type)


def sum_money(column: ColumnOrName) -> Column:
    """Sum monetary amounts, treating nulls as 0."""
    return coalesce_zero(F.sum(as_column(column))).cast(MONEY_SUM_TYPE)


def row_count() -> Column:
    """Count all rows."""
    return F.count(F.lit(1))


def count_positive(column: ColumnOrName) -> Column:
    """Count values greater than 0, such as fees that were charged."""
    return F.count_if(as_column(column) > 0)


def net_flag(column: ColumnOrName) -> Column:
    """Return 1 if the sum of the flags is nonzero, 0 if it is zero, or null if all are null."""
    return (F.sum(as_column(column)) != 0).cast("int")


def last_value(column: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Return the value from the last row when sorted by `order_by`, even if that value is null.

    Nulls sort first. Ties are broken by the value itself, so the result is independent of input
    row order.
    """
    sort_keys = [as_column(key).alias(f"rank_{i}") for i, key in enumerate(order_by)]
    return F.max(F.struct(*sort_keys, as_column(column).alias("value")))["value"]


def when_status(column: ColumnOrName, status: str) -> Column:
    """Return the column's value where `order_type` equals `status`, and null otherwise."""
    return F.when(F.col("order_type") == status, as_column(column))


def count_status(*statuses: str) -> Column:
    """Count orders whose `order_type` is one of `statuses`."""
    return F.count_if(F.col("order_type").isin(*statuses))


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(as_column(column), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
