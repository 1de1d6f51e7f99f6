"""Time-to-reorder survival analysis using the Kaplan-Meier estimator.

Averaging only completed intervals would ignore customers who have not reordered yet. Their open
intervals are instead right-censored at the end of the observation period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.series import filter_customer_orders
from tillroll.sources.scratch import leaves_only_result, materialise


@leaves_only_result
def reorder_survival(orders: DataFrame) -> DataFrame:
    """Compute the number at risk and the survival probability for each duration in days.

    Each distinct order date starts an interval for that customer. It ends in a reorder on their
    next order date, or is right-censored at the latest date in the table. Intervals starting on a
    customer's first order date form a separate stratum. Orders are first deduplicated by customer
    and date, so the number of calendar days bounds every window.
    """
    order_dates = filter_customer_orders(orders).select("customer_id", "dt").distinct()
    customer_window = Window.partitionBy("customer_id").orderBy("dt")
    intervals = order_dates.select(
        F.lag("dt").over(customer_window).isNull().alias("first_wait"),
        "dt",
        F.lead("dt").over(customer_window).alias("next_dt"),
    )
    # Keep the start date of censored intervals: their duration depends on the table's latest date.
    interval_counts = materialise(
        intervals.groupBy(
            "first_wait",
            F.datediff("next_dt", "dt").alias("days"),
            F.when(F.col("next_dt").isNull(), F.col("dt")).alias("waiting_since"),
        ).count()
    )
    censored_duration = F.datediff(
        interval_counts.agg(F.max("waiting_since")).scalar(), "waiting_since"
    )
    is_censored = F.col("waiting_since").isNotNull()
    duration_counts = (
        interval_counts.withColumn("days", F.coalesce("days", censored_duration))
        .groupBy("first_wait", "days")
        .agg(
            F.sum(F.when(is_censored, 0).otherwise(F.col("count"))).alias("reorders"),
            F.sum(F.when(is_censored, F.col("count")).otherwise(0)).alias("cut_off"),
        )
    )
    stratum_window = Window.partitionBy("first_wait")
    at_risk = F.sum(F.col("reorders") + F.col("cut_off")).over(
        stratum_window.orderBy(F.desc("days"))
    )
    survival_prob = F.product(1 - F.col("reorders") / F.col("at_risk")).over(
        stratum_window.orderBy("days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "first_wait",
        "days",
        "at_risk",
        "reorders",
        "cut_off",
        survival_prob.alias("still_waiting"),
    )
