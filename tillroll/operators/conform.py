"""Conform a DataFrame to a target schema: add, cast, fill, select and rename columns.

Each operator is a projection and needs no shuffle. Column names are case-insensitive, as in Spark.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.functions.columns import as_column, find_field
from tillroll.functions.numerals import lenient_cast


def add_missing_columns(
    df: DataFrame,
    columns: Iterable[str],
    value: object,
    data_type: DataType | str | None = None,
) -> DataFrame:
    """Append each missing column as a constant. Existing columns and their nulls are unchanged."""
    missing_cols: dict[str, str] = {}
    for name in columns:
        if find_field(df, name) is None:
            missing_cols.setdefault(name.lower(), name)
    constant = F.lit(value) if data_type is None else F.lit(value).cast(data_type)
    return (
        df.withColumns(dict.fromkeys(missing_cols.values(), constant))
        if missing_cols
        else df
    )


def cast_columns(
    df: DataFrame,
    columns: Iterable[str],
    data_type: DataType | str,
    absent_value: object = None,
) -> DataFrame:
    """Cast columns to `data_type`, preserving their order. Values that fail to cast become null.

    Missing columns are appended with `absent_value`; existing nulls stay null.
    """
    columns = list(columns)
    result_type = (
        DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
    )
    existing_fields = [
        field for name in columns if (field := find_field(df, name)) is not None
    ]
    typed_df = df.withColumns(
        {
            field.name: lenient_cast(field.name, field.dataType, result_type)
            for field in existing_fields
        }
    )
    return add_missing_columns(typed_df, columns, absent_value, result_type)


def fill_nulls(
    df: DataFrame,
    value: bool | int | float | str | None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Replace nulls with `value` in all type-compatible columns, optionally limited to `columns`.

    A number fills numeric columns and a string fills string columns. None is a no-op.
    """
    if value is None:
        return df
    return df.fillna(value, subset=None if columns is None else list(columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, allowing swaps. Renamed columns go last, in mapping order."""
    source_names = {name.lower() for name in mapping}
    unchanged_cols = [
        as_column(name) for name in df.columns if name.lower() not in source_names
    ]
    return df.select(
        *unchanged_cols, *(as_column(old).alias(new) for old, new in mapping.items())
    )


def rename_and_fill(
    df: DataFrame,
    mapping: Mapping[str, str],
    value: bool | int | float | str | None = None,
    absent_type: DataType | str | None = None,
    *,
    add_absent: bool = True,
    fill_only: Iterable[str] | None = None,
) -> DataFrame:
    """Fill nulls and rename columns to match a downstream schema.

    Missing source columns are added with `value`, or raise an error if `add_absent` is false. Nulls
    are filled in all type-compatible columns, renamed or not, unless `fill_only` gives a subset.
    """
    if add_absent:
        df = add_missing_columns(df, mapping, value, absent_type)
    return rename_columns(fill_nulls(df, value, fill_only), mapping)
