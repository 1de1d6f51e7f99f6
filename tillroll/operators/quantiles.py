"""Exact quantiles for groups of any size, without a full sort.

The first pass builds a histogram of each group over narrow logarithmic buckets to find the bucket
containing each target rank. The second pass counts rows per distinct value in those buckets only,
and ranks the values in range slices, so a bucket can contain any number of distinct values.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import row_count
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import SLICE_COLUMN, assign_range_slices
from tillroll.sources.scratch import leaves_only_result, materialise

# Buckets are under 1% wide, and about 9,000 of them cover the full range of monetary amounts.
_BUCKETS_PER_LOG_UNIT = 128


def _log_bucket(value: Column) -> Column:
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def _quantile_rank(fraction: Fraction, num_rows: Column) -> Column:
    """Return max(ceiling(fraction * num_rows), 1), using integers to avoid rounding errors."""
    scaled = num_rows * fraction.numerator + (fraction.denominator - 1)
    return F.greatest(
        F.call_function("div", scaled, F.lit(fraction.denominator)), F.lit(1)
    )


def _add_cumulative_count(
    value_counts: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Add `_reach`, the cumulative count of rows in the group up to and including this `_value`."""
    sliced = assign_range_slices(value_counts, [*bucket_keys, "_value"])
    slice_keys = [*bucket_keys, SLICE_COLUMN]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(SLICE_COLUMN)
    offsets = sliced.groupBy(*slice_keys).agg(F.sum("_rows").alias("_rows"))
    offsets = offsets.select(
        *slice_keys,
        (F.sum("_rows").over(bucket_window) - F.col("_rows")).alias("_earlier")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*slice_keys).orderBy("_value")
    )
    with_offsets = lookup(sliced, offsets, slice_keys, "inner")
    return with_offsets.withColumn(
        "_reach", F.col("_below") + F.col("_earlier") + running_count
    )


@leaves_only_result
def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, Fraction],
    count_name: str = "rows",
) -> DataFrame:
    """Return each group's non-null count n and one quantile column per named fraction p.

    Uses the nearest-rank method: the value at rank ceiling(p * n) in ascending order. With no
    interpolation, the result occurs in the group and keeps the column's type. Values must be finite.
    """
    bucketed = frame.filter(F.col(column).isNotNull()).select(
        *keys, _log_bucket(F.col(column)).alias("_band"), F.col(column).alias("_value")
    )
    bucket_keys = [*keys, "_band"]
    target_ranks = {
        name: _quantile_rank(p, F.col(count_name)) for name, p in fractions.items()
    }

    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*bucket_keys).agg(row_count().alias("_rows"))
    histogram = histogram.withColumns(
        {
            count_name: F.sum("_rows").over(group_window),
            "_below": F.sum("_rows").over(group_window.orderBy("_band"))
            - F.col("_rows"),
        }
    )
    contains_target_rank = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: (rank - F.col("_below")).between(1, F.col("_rows")),
    )
    target_buckets = materialise(histogram.filter(contains_target_rank).drop("_rows"))

    candidates = lookup(bucketed, target_buckets, bucket_keys, "inner")
    value_counts = candidates.groupBy(*bucket_keys, count_name, "_below", "_value").agg(
        row_count().alias("_rows")
    )
    ranked = _add_cumulative_count(value_counts, bucket_keys)
    return ranked.groupBy(*keys, count_name).agg(
        *(
            F.min(F.when(F.col("_reach") >= rank, F.col("_value"))).alias(name)
            for name, rank in target_ranks.items()
        )
    )
