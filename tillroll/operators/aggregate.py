"""Sums, averages and pivots over arbitrary grouping keys, each in a single aggregation.

Null keys form their own group.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.measures import ResultType, mean_of, row_count, sum_of

MAX_PIVOT_COLUMNS = 1000

# Columns to aggregate: either column names, or a mapping from column name to output alias.
MeasureColumns = Iterable[str] | Mapping[str, str]


def _resolve_aliases(columns: MeasureColumns, suffix: str) -> Mapping[str, str]:
    if isinstance(columns, Mapping):
        return columns
    return {column: f"{column}_{suffix}" for column in columns}


def sum_measures(
    columns: MeasureColumns, result_type: ResultType = None
) -> list[Column]:
    """Build a sum expression for each column, aliased `<column>_sum` by default."""
    aliases = _resolve_aliases(columns, "sum")
    return [sum_of(column, result_type).alias(name) for column, name in aliases.items()]


def avg_measures(
    columns: MeasureColumns, result_type: ResultType = None
) -> list[Column]:
    """Build an average expression for each column, aliased `<column>_avg` by default."""
    aliases = _resolve_aliases(columns, "avg")
    return [
        mean_of(column, result_type).alias(name) for column, name in aliases.items()
    ]


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    columns: MeasureColumns,
    result_type: ResultType = None,
) -> DataFrame:
    """Sum columns per group. Uses Spark's default result type unless `result_type` is set."""
    return df.groupBy(*keys).agg(*sum_measures(columns, result_type))


def group_avg(
    df: DataFrame,
    keys: Sequence[str],
    columns: MeasureColumns,
    result_type: ResultType = None,
) -> DataFrame:
    """Average columns per group. Uses Spark's default result type unless `result_type` is set."""
    return df.groupBy(*keys).agg(*avg_measures(columns, result_type))


def collect_distinct_values(
    df: DataFrame, column: str, limit: int = MAX_PIVOT_COLUMNS
) -> list:
    """Collect a column's distinct values, including null, by descending frequency.

    Raises ValueError if there are more than `limit`, as the cardinality is too high to pivot on.
    """
    counts_df = df.groupBy(as_column(column).alias("value")).agg(
        row_count().alias("rows")
    )
    rows = counts_df.orderBy(F.desc("rows"), "value").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; list the ones to pivot on"
        )
    return [row.value for row in rows]


def _make_pivot_column_names(values: Sequence, keys: Sequence[str]) -> list[str]:
    """Build a column name per value, adding a numeric suffix on case-insensitive collisions."""
    used_names = {key.lower() for key in keys}
    names = []
    for value in values:
        name = base_name = "null" if value is None else str(value) or "empty"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence | None,
    agg_fn: Callable[[Column], Column],
    value_expr: Column,
) -> DataFrame:
    """Pivot with conditional aggregates, which need one shuffle; `GroupedData.pivot` needs two."""
    if values is None:
        values = collect_distinct_values(df, pivot_col)
    agg_exprs = [
        agg_fn(F.when(as_column(pivot_col).eqNullSafe(F.lit(value)), value_expr)).alias(
            name
        )
        for value, name in zip(values, _make_pivot_column_names(values, keys))
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )


def pivot_count(
    df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence | None = None
) -> DataFrame:
    """Count rows per group, with one column per value of `pivot_col`. Empty cells are null.

    If `values` is omitted, an extra pass collects them. Values that differ only in case get a
    suffix, as in `Delivered` and `DELIVERED_2`, so that every column can be selected and written.
    """
    return _pivot(df, keys, pivot_col, values, F.sum, F.lit(1))


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    column: str,
    values: Sequence | None = None,
) -> DataFrame:
    """Pivot like `pivot_count`, with the sum of `column` in each cell."""
    return _pivot(df, keys, pivot_col, values, sum_of, as_column(column))


def pivot_avg(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    column: str,
    values: Sequence | None = None,
) -> DataFrame:
    """Pivot like `pivot_count`, with the average of `column` in each cell."""
    return _pivot(df, keys, pivot_col, values, mean_of, as_column(column))
