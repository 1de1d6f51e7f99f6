"""Running totals and lag/lead over sequences too large for a single task.

A window function moves its whole partition into one task. These operators first range-partition
the data by sort order into slices of similar size. Windows run within each slice, and values that
cross a slice boundary come from an auxiliary table with one or two rows per slice.
"""

import decimal
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.sources.scratch import CheckpointFn, materialise

SLICE_COLUMN = "_slice"

# Spark decimals have up to 38 digits of precision, while Python defaults to 28.
_MAX_DECIMAL_PRECISION = 38


def assign_range_slices(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    slices: int | None = None,
    keep: CheckpointFn = materialise,
) -> DataFrame:
    """Add `SLICE_COLUMN`, a range partition ID that is non-decreasing along `order_by`.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    `slices` is the maximum slice count and defaults to the session's number of shuffle partitions.
    """
    partitioned_df = df.repartitionByRange(*([slices] if slices else []), *order_by)
    return keep(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def add_running_totals(
    sliced_df: DataFrame, order_by: Sequence[ColumnOrName], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's running total, including the current row, named by its key in `exprs`.

    `sliced_df` must come from `assign_range_slices` with the same ordering, without ties.
    """
    sum_exprs = [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in exprs.items()
    ]
    slice_totals = {
        row[SLICE_COLUMN]: row
        for row in sliced_df.groupBy(SLICE_COLUMN).agg(*sum_exprs).collect()
    }
    slice_ids = range(max(slice_totals, default=0))

    def get_slice_offset(name: str) -> Column:
        preceding_totals = (
            slice_totals[i][name] if i in slice_totals else 0 for i in slice_ids
        )
        return F.lit(list(accumulate(preceding_totals, initial=0)))[F.col(SLICE_COLUMN)]

    running_window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with decimal.localcontext(prec=_MAX_DECIMAL_PRECISION):
        totals = {
            name: F.sum(expr).over(running_window) + get_slice_offset(name)
            for name, expr in exprs.items()
        }
    return sliced_df.withColumns(totals)


def add_lag_or_lead(
    sliced_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    column: str,
    output_col: str,
    *,
    following: bool
) -> DataFrame:
    """Add the lag of `column` within each key as `output_col`, or the lead if `following` is true.

    `sliced_df` must come from `assign_range_slices` on `key` and then `order_by`, and may have been
    filtered since. The key must be non-null, and the ordering must have no ties within a key.
    """
    shift_fn = F.lead if following else F.lag
    row_struct = F.struct(key, *order_by, F.col(column).alias("_value"))
    boundary_rows = F.array_distinct(F.array(F.min(row_struct), F.max(row_struct)))
    boundary_df = (
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(boundary_rows.alias("_ends"))
        .select(SLICE_COLUMN, F.inline("_ends"))
    )

    key_window = Window.partitionBy(key).orderBy(*order_by)
    cross_slice_df = (
        boundary_df.select(
            SLICE_COLUMN,
            key,
            shift_fn(SLICE_COLUMN).over(key_window).alias("_other_slice"),
            shift_fn("_value").over(key_window).alias("_crossing"),
        )
        .filter(F.col("_other_slice") != F.col(SLICE_COLUMN))
        .drop("_other_slice")
    )

    slice_window = Window.partitionBy(SLICE_COLUMN, key).orderBy(*order_by)
    is_boundary = shift_fn(SLICE_COLUMN).over(slice_window).isNull()
    shifted_value = F.when(is_boundary, F.col("_crossing")).otherwise(
        shift_fn(column).over(slice_window)
    )
    # At most one key spans each slice boundary, which bounds the broadcast size.
    joined_df = sliced_df.join(F.broadcast(cross_slice_df), [SLICE_COLUMN, key], "left")
    return joined_df.withColumn(output_col, shifted_value).drop("_crossing")
