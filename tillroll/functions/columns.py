"""Helpers for quoting, resolving and normalising columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Coerce to a Column. Names are quoted, so dots in CSV headers are not read as field access."""
    return column if isinstance(column, Column) else F.col(quoted(column))


def find_field(df: DataFrame, name: str) -> StructField | None:
    """Look up a schema field case-insensitively, as Spark does. Return None if it is missing."""
    return next(
        (field for field in df.schema if field.name.lower() == name.lower()), None
    )


def normalize_customer_id(customer_id: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters so that variants of a customer ID compare equal."""
    return F.translate(F.trim(as_column(customer_id)), ascii_uppercase, ascii_lowercase)
