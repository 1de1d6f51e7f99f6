"""Assign rows to weeks based on a date column or a yyyyMMdd string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import as_column, find_field
from tillroll.functions.dates import is_malformed_date, parse_date, week_label


def _is_string_column(df: DataFrame, name: str) -> bool:
    field = find_field(df, name)
    return field is not None and isinstance(field.dataType, StringType)


def parse_business_date(df: DataFrame, date_column: str = "dt") -> Column:
    """Convert `date_column` to a date. Malformed strings become null."""
    if _is_string_column(df, date_column):
        return parse_date(date_column)
    return as_column(date_column).cast("date")


def fail_on_malformed_dates(df: DataFrame, date_column: str = "dt") -> DataFrame:
    """Make any action on the DataFrame fail on a malformed date, reporting the invalid value.

    The check is a filter, so it runs even if the action does not select the date column.
    """
    if not _is_string_column(df, date_column):
        return df
    message = F.concat(
        F.lit(f"{date_column} is not a yyyyMMdd date: "), as_column(date_column)
    )
    return df.filter(F.assert_true(~is_malformed_date(date_column), message).isNull())


def add_period_start(
    df: DataFrame, date_column: str = "dt", *, strict: bool = False
) -> DataFrame:
    """Add or replace `period_start`, the Monday on or before the date, formatted as yyyyMMdd.

    Null dates yield null. Malformed dates also yield null, or fail the job if `strict` is true.
    """
    if strict:
        df = fail_on_malformed_dates(df, date_column)
    return df.withColumn(
        "period_start", week_label(parse_business_date(df, date_column))
    )
