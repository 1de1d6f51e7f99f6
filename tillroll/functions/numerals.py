"""Lenient numeric parsing for string columns. Unparseable values become null instead of raising.

Values are validated against regex patterns before casting. On their own, Spark's casts would also
accept non-ASCII digits and control characters, and incur an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    StringType,
)

from tillroll.functions.columns import as_column, quoted
from tillroll.schema import MONEY

_INTEGER_PATTERN = "[0-9]++"
_WITH_INTEGER_PART_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]*+)?"
_FRACTION_ONLY_PATTERN = r"\.[0-9]++"
_DECIMAL_PATTERN = f"(?:{_WITH_INTEGER_PART_PATTERN}|{_FRACTION_ONLY_PATTERN})"
_SCIENTIFIC_PATTERN = f"{_DECIMAL_PATTERN}[eE][+-]?{_INTEGER_PATTERN}"


def _is_numeric_sql(pattern: str) -> str:
    return rf"cell RLIKE r'^\s*+[+-]?{pattern}\s*+\z'"


def _eval_cell_expr(column_name: str, expression: str) -> Column:
    """Evaluate a SQL expression with `cell` bound to the given column.

    The lambda keeps the expression out of whole-stage codegen. Inlining it for a dozen columns
    generates a method too large for the JVM to JIT-compile, making loads several times slower.
    """
    return F.expr(f"transform(array({quoted(column_name)}), cell -> {expression})[0]")


def parse_decimal(column_name: str, result_type: DecimalType = MONEY) -> Column:
    """Parse a signed decimal with an optional exponent, rounding half away from zero."""
    sql_type = result_type.simpleString()
    # Treat tiny values as 0: rounding 1e-999999999 exactly would need billion-digit arithmetic.
    is_negligible = f"abs(try_cast(cell AS DOUBLE)) < 1e-{result_type.scale + 1}"
    expression = f"""
        CASE
            WHEN {_is_numeric_sql(_DECIMAL_PATTERN)} THEN try_cast(cell AS {sql_type})
            WHEN {_is_numeric_sql(_SCIENTIFIC_PATTERN)} THEN try_cast(if({is_negligible}, '0', cell) AS {sql_type})
        END
    """
    return _eval_cell_expr(column_name, expression)


def parse_integer(
    column_name: str, result_type: IntegralType = IntegerType()
) -> Column:
    """Parse a signed number with no exponent, truncating any fraction: '12.7' becomes 12."""
    sql_type = result_type.simpleString()
    expression = f"""
        CASE
            WHEN {_is_numeric_sql(_WITH_INTEGER_PART_PATTERN)}
                THEN try_cast(substring_index(cell, '.', 1) AS {sql_type})
            WHEN {_is_numeric_sql(_FRACTION_ONLY_PATTERN)} THEN cast(0 AS {sql_type})
        END
    """
    return _eval_cell_expr(column_name, expression)


def parse_order_id(column_name: str) -> Column:
    """Parse a string order ID as a 64-bit integer, returning null if invalid."""
    return _eval_cell_expr(
        column_name,
        f"if({_is_numeric_sql(_INTEGER_PATTERN)}, try_cast(cell AS BIGINT), NULL)",
    )


def lenient_cast(
    column_name: str, source_type: DataType, result_type: DataType
) -> Column:
    """Cast a column to `result_type`, returning null for values that cannot be converted."""
    if isinstance(source_type, StringType):
        if isinstance(result_type, DecimalType):
            return parse_decimal(column_name, result_type)
        if isinstance(result_type, IntegralType):
            return parse_integer(column_name, result_type)
    return as_column(column_name).try_cast(result_type)
