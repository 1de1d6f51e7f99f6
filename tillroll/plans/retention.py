"""Weekly retention analysis: cohorts, customer flows and channel transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import add_weeks, weeks_between
from tillroll.functions.measures import sum_money, safe_divide, row_count
from tillroll.operators.modes import group_mode
from tillroll.plans.series import (
    customer_week_window,
    filter_customer_orders,
    weekly_totals,
)
from tillroll.sources.scratch import leaves_only_result, materialise


@leaves_only_result
def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention rate and revenue by weekly cohort and age in weeks.

    A customer's cohort is the week of their first stored order. Inactive weeks are zero-filled.
    """
    cohort_activity = materialise(
        weekly_totals(orders)
        .withColumn("cohort_week", F.first("week_start").over(customer_week_window()))
        .groupBy("cohort_week", "week_start")
        .agg(row_count().alias("customers"), sum_money("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_start")
    span_end_week = F.coalesce(
        F.date_sub(F.lead("week_start").over(cohort_window), 7),
        cohort_activity.agg(F.max("week_start")).scalar(),
    )
    spans = cohort_activity.withColumns(
        {
            "cohort_size": F.first("customers").over(cohort_window),
            "quiet_weeks": weeks_between("week_start", span_end_week),
        }
    )
    dense_weeks = spans.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), "quiet_weeks"))
    )

    def zero_if_inactive(column: str) -> Column:
        return F.when(F.col("weeks_later") == 0, F.col(column)).otherwise(0)

    return dense_weeks.select(
        "cohort_week",
        (weeks_between("cohort_week", "week_start") + F.col("weeks_later")).alias(
            "age_weeks"
        ),
        "cohort_size",
        zero_if_inactive("customers").alias("active_customers"),
        safe_divide(zero_if_inactive("customers"), "cohort_size").alias("retention"),
        zero_if_inactive("revenue").alias("revenue"),
    )


@leaves_only_result
def customer_flows(orders: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per calendar week."""
    gap_weeks = F.col("weeks_since_previous")
    weekly_counts = materialise(
        filter_customer_orders(orders)
        .select("customer_id", "week_start")
        .distinct()
        .withColumn(
            "weeks_since_previous",
            weeks_between(
                F.lag("week_start").over(customer_week_window()), "week_start"
            ),
        )
        .groupBy("week_start")
        .agg(
            row_count().alias("active"),
            F.count_if(gap_weeks.isNull()).alias("new_customers"),
            F.count_if(gap_weeks == 1).alias("retained"),
            F.count_if(gap_weeks > 1).alias("reactivated"),
        )
    )
    week_bounds = weekly_counts.agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    )
    week_offsets = week_bounds.withColumn(
        "n", F.explode(F.sequence(F.lit(0), weeks_between("first", "last")))
    )
    calendar = week_offsets.select(add_weeks("first", "n").alias("week_start"))
    prior_week_counts = weekly_counts.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("active").alias("active_before"),
    )
    flows = calendar.join(weekly_counts, "week_start", "left").join(
        prior_week_counts, "week_start", "left"
    )
    lapsed_count = F.col("active_before") - F.col("retained")
    return flows.fillna(0).select(*weekly_counts.columns, lapsed_count.alias("lapsed"))


def count_channel_transitions(orders: DataFrame) -> DataFrame:
    """Count transitions in customers' most frequent channel between successive active weeks.

    `share` is the channel pair's fraction of all transitions out of `from_source`.
    """
    weekly_channels = group_mode(
        filter_customer_orders(orders),
        ["customer_id", "week_start"],
        "order_source",
        "from_source",
    )
    transitions = weekly_channels.withColumns(
        {
            "to_source": F.lead("from_source").over(customer_week_window()),
            "next_week": F.lead("week_start").over(customer_week_window()),
        }
    ).filter(F.col("next_week").isNotNull())
    customer_pair_counts = transitions.groupBy(
        "customer_id", "from_source", "to_source"
    ).count()
    pair_counts = customer_pair_counts.groupBy("from_source", "to_source").agg(
        F.sum("count").alias("transitions"), row_count().alias("customers")
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_source"))
    return pair_counts.withColumn("share", safe_divide("transitions", total_outgoing))
