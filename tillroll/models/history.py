"""Point-in-time customer snapshots with historical features and subsequent outcomes."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_money, coalesce_zero, safe_divide, row_count
from tillroll.plans.series import filter_customer_orders

# Trailing window sizes, in weeks, for order counts.
WINDOW_WEEKS = (4, 8, 12, 26, 52)

_WEEKS_PER_YEAR = 52
# The standard limit for `clipped_ratio`.
MAX_MULTIPLE = 50.0


def aggregate_by_relative_week(orders: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate orders by customer and `week`, where week 0 starts at the cutoff."""
    day = F.datediff("dt", F.lit(cutoff))
    is_discounted = F.col("discount_active") > 0
    return (
        filter_customer_orders(orders)
        .groupBy("customer_id", F.floor(day / 7).alias("week"))
        .agg(
            row_count().alias("orders"),
            F.count_if(is_discounted).alias("discounted"),
            sum_money("order_revenue").alias("revenue"),
            sum_money("order_profit").alias("profit"),
            F.sum(F.ln("order_revenue")).alias("log_baskets"),
            F.count_if(F.col("order_revenue") > 0).alias("baskets"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )


def sum_over_weeks(column: Column | str, first_week: int, last_week: int) -> Column:
    """Sum a weekly column over an inclusive range of week offsets, for use in `build_snapshots`."""
    value = F.col(column) if isinstance(column, str) else column
    return coalesce_zero(
        F.sum(F.when(F.col("offset").between(first_week, last_week), value))
    )


def build_snapshots(
    weekly_orders: DataFrame, as_of: Sequence[int], *outcomes: Column
) -> DataFrame:
    """Build one row per customer and `as_of` week, for customers who ordered before that week.

    All columns use only prior data, except `outcomes`, which are built with `sum_over_weeks`.
    """
    # Repartition by customer before exploding to avoid shuffling one copy per snapshot.
    exploded = weekly_orders.repartition("customer_id").withColumn(
        "as_of", F.explode(F.lit(list(as_of)))
    )
    with_offsets = exploded.withColumn("offset", F.col("week") - F.col("as_of"))

    def prior_value(name: str) -> Column:
        return F.when(F.col("offset") < 0, F.col(name))

    snapshot_day = 7 * F.col("as_of")
    snapshots = with_offsets.groupBy("customer_id", "as_of").agg(
        (snapshot_day - F.max(prior_value("last_day"))).alias("recency_days"),
        (snapshot_day - F.min(prior_value("first_day"))).alias("tenure_days"),
        F.sum(prior_value("orders")).alias("orders"),
        F.count(prior_value("orders")).alias("active_weeks"),
        *(
            sum_over_weeks("orders", -weeks, -1).alias(f"orders_{weeks}w")
            for weeks in WINDOW_WEEKS
        ),
        sum_over_weeks(F.lit(1), -12, -1).alias("active_weeks_12w"),
        safe_divide(
            F.sum(prior_value("discounted")), F.sum(prior_value("orders"))
        ).alias("discount_share"),
        # Use the geometric mean, which is robust to an outlier such as a mistyped amount.
        F.coalesce(
            F.exp(
                safe_divide(
                    F.sum(prior_value("log_baskets")), F.sum(prior_value("baskets"))
                )
            ),
            F.lit(1.0),
        ).alias("basket"),
        *outcomes,
    )
    return snapshots.filter(F.col("orders").isNotNull())


def get_training_weeks(outcome_weeks: int) -> list[int]:
    """Return a year of snapshot weeks, four weeks apart, whose outcomes are known by the cutoff."""
    return [-outcome_weeks - weeks for weeks in range(0, _WEEKS_PER_YEAR, 4)]


def season_features(examples: DataFrame, training_weeks: Sequence[int]) -> list[Column]:
    """Return cyclical time-of-year features, or none if the earliest training week has no data."""
    if examples.filter(F.col("as_of") == min(training_weeks)).isEmpty():
        return []
    angle = F.col("as_of") * (2 * math.pi / _WEEKS_PER_YEAR)
    return [F.sin(angle), F.cos(angle)]


def weekly_order_rate(window_weeks: int) -> Column:
    """Return smoothed orders per week over a trailing window, shortened for newer customers."""
    observed_weeks = F.least(F.lit(window_weeks), F.col("tenure_days") / 7 + 2)
    return (F.col(f"orders_{window_weeks}w") + 0.1) / observed_weeks


def baseline_weekly_spend() -> Column:
    """Return a simple, positive estimate of a customer's weekly revenue for models to adjust."""
    return F.col("basket") * (weekly_order_rate(8) + weekly_order_rate(26)) / 2


def clipped_ratio(amount: Column, baseline: Column, limit: float) -> Column:
    """Clip `amount / baseline` to [-limit, limit] so that a mistyped amount cannot skew a fit."""
    return F.greatest(
        F.least(safe_divide(amount, baseline), F.lit(limit)), F.lit(-limit)
    )


def activity_features() -> dict[str, Column]:
    """Return activity features that saturate, so the guest account is not an outlier."""
    recency_weeks = F.col("recency_days") / 7
    active_share = F.col("active_weeks") / (
        (F.col("tenure_days") - F.col("recency_days")) / 7 + 2
    )
    missed_weeks = recency_weeks * active_share
    return {
        "recency": F.log1p(recency_weeks),
        "missed_weeks": F.log1p(missed_weeks),
        "long_overdue": missed_weeks / (missed_weeks + 4),
        "tenure": F.log1p(F.least(F.col("tenure_days") / 7, F.lit(26))),
        "active_share": active_share,
        "recent_weeks": F.col("active_weeks_12w") / 12,
        "few_recent_orders": 1 / F.sqrt(1 + F.col("orders_12w")),
        "few_orders": 1 / F.sqrt(F.col("orders")),
        "momentum": F.ln(weekly_order_rate(4) / weekly_order_rate(26)),
        "drift": F.ln(weekly_order_rate(12) / weekly_order_rate(52)),
    }
