"""A/B test analysis of a randomised discount campaign.

A trial is one account in one fortnight, in either the treatment (offer) or control arm. Assignment
is random, so the difference in means estimates the treatment effect. The CUPED adjustment for
pre-campaign spend reduces the variance of that estimate without biasing it (Deng et al., "Improving
the sensitivity of online controlled experiments by utilizing pre-experiment data", 2013).
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, row_count
from tillroll.operators.joins import lookup

TRIAL_METRICS = ("revenue", "profit", "discount")
# Sample ratio mismatch threshold. A true 50/50 split exceeds it in about 1 in 370 campaigns.
_BALANCE_MAX_STDDEVS = 3


def filter_valid_trials(trials: DataFrame) -> DataFrame:
    """Filter to trials with a `dt` and a valid arm, casting metrics to double with nulls as 0."""
    valid_trials = trials.filter(F.col("dt").isNotNull() & F.col("offered").isin(0, 1))
    return valid_trials.withColumns(
        {name: coalesce_zero(name).cast("double") for name in TRIAL_METRICS}
    )


def _compute_arm_stats(
    trials: DataFrame, orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute per-arm counts, means and sums of squared deviations in one pass over the trials."""
    baselines = (
        orders.filter(
            F.col("customer_id").isNotNull() & F.col("dt").between(first_day, last_day)
        )
        .groupBy("customer_id")
        .agg(F.sum("order_revenue").cast("double").alias("baseline"))
    )
    with_baseline = lookup(filter_valid_trials(trials), baselines, ["customer_id"])
    y, x = F.col("value"), coalesce_zero("baseline")
    return (
        with_baseline.unpivot(
            ["dt", "offered", "baseline"], list(TRIAL_METRICS), "measure", "value"
        )
        .groupBy("dt", "measure", "offered")
        .agg(
            row_count().alias("n"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.regr_sxx(y, x).alias("xx"),
            F.regr_sxy(y, x).alias("xy"),
            F.regr_syy(y, x).alias("yy"),
            F.min(x).alias("least_x"),
            F.max(x).alias("greatest_x"),
        )
    )


def compute_trial_lift(
    trials: DataFrame, orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute raw and CUPED-adjusted lift, with standard errors, per fortnight and metric.

    The covariate is each account's pre-campaign revenue from `first_day` to `last_day`. Lift is
    null if an arm is empty, and the standard error is null if an arm has fewer than two rows.
    `balanced` is false on a sample ratio mismatch against 50/50. Trials are not deduplicated.
    """
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    pooled_window = Window.partitionBy("dt", "measure")

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(n * mean).over(pooled_window) / F.sum(n).over(pooled_window)

    arm_stats = _compute_arm_stats(trials, orders, first_day, last_day).withColumns(
        {"dx": subtract_pooled_mean(x), "dy": subtract_pooled_mean(y)}
    )
    baseline_varies = F.min("least_x").over(pooled_window) < F.max("greatest_x").over(
        pooled_window
    )
    pooled_sxy = F.sum(F.col("xy") + n * F.col("dx") * F.col("dy")).over(pooled_window)
    pooled_sxx = F.sum(F.col("xx") + n * F.col("dx") ** 2).over(pooled_window)
    arm_stats = arm_stats.withColumn(
        "slope", F.when(baseline_varies, F.try_divide(pooled_sxy, pooled_sxx))
    )
    slope = coalesce_zero("slope")

    def get_arm_value(offered: int, value: Column) -> Column:
        return F.max(F.when(F.col("offered") == offered, value))

    def lift(mean: Column) -> Column:
        return get_arm_value(1, mean) - get_arm_value(0, mean)

    def standard_error(sum_of_squares: Column) -> Column:
        variance_of_mean = F.try_divide(
            F.greatest(sum_of_squares, F.lit(0.0)), (n - 1.0) * n
        )
        return F.sqrt(
            get_arm_value(1, variance_of_mean) + get_arm_value(0, variance_of_mean)
        )

    offered_rows = coalesce_zero(get_arm_value(1, n))
    control_rows = coalesce_zero(get_arm_value(0, n))
    max_imbalance = _BALANCE_MAX_STDDEVS * F.sqrt(offered_rows + control_rows)
    residual_sum_of_squares = (
        F.col("yy") - 2 * slope * F.col("xy") + slope**2 * F.col("xx")
    )
    return arm_stats.groupBy("dt", "measure").agg(
        offered_rows.alias("offered_rows"),
        control_rows.alias("control_rows"),
        lift(y).alias("lift"),
        standard_error(F.col("yy")).alias("lift_error"),
        lift(y - slope * x).alias("adjusted_lift"),
        standard_error(residual_sum_of_squares).alias("adjusted_error"),
        (F.abs(offered_rows - control_rows) <= max_imbalance).alias("balanced"),
    )
