"""Compute the mode (most frequent value) per group.

Spark's `mode` ignores nulls and holds all of a group's distinct values in one task, which fails
for the guest account and its millions of addresses. Pre-aggregating by group and value distributes
a skewed group across the cluster; only one candidate per task reaches the final aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.measures import row_count


def compute_modes(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute the mode of several columns per group in a single pass.

    `columns` maps each column to its output alias. The mode is null only if null is strictly the
    most frequent value. Ties resolve to the greatest value.
    """
    temp_cols = [f"_value_{n}" for n in range(len(columns))]
    values_df = df.select(
        *keys, *(as_column(c).alias(name) for c, name in zip(columns, temp_cols))
    )
    counts_df = values_df.groupingSets(
        [[*keys, name] for name in temp_cols], *keys, *temp_cols
    ).agg(
        row_count().alias("_rows"),
        *((F.grouping(name) == 0).alias(f"{name}_counted") for name in temp_cols),
    )
    mode_exprs = [
        F.max(F.when(F.col(f"{name}_counted"), F.struct("_rows", name)))[name].alias(
            alias
        )
        for name, alias in zip(temp_cols, columns.values())
    ]
    return counts_df.groupBy(*keys).agg(*mode_exprs)


def group_mode(
    df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None
) -> DataFrame:
    """Compute the mode of one column per group, aliased `mode(<column>)` by default."""
    return compute_modes(df, keys, {column: alias or f"mode({column})"})
