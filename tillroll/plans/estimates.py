"""Approximate distinct counts and quantiles, using sketches of bounded size for any group size."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import row_count
from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans.series import filter_customer_orders
from tillroll.plans.trading import filter_dated_orders
from tillroll.sources.scratch import leaves_only_result, materialise

# 2**14 HyperLogLog buckets: a sketch of at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

TAIL_QUANTILES = {f"p{percent}": Fraction(percent, 100) for percent in (50, 90, 99)}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# The quantile sketch stores doubles, which round-trip all monetary amounts below this limit.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the exact order count and a mergeable customer sketch (`digest`) per city and week."""
    # Hash the id first: the sketch would skip the empty string, which is a valid customer id.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K)
    return (
        filter_customer_orders(orders)
        .groupBy("order_city", "week_start")
        .agg(row_count().alias("orders"), sketch.alias("digest"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per city for each week and its trailing four-week window."""
    four_week_window = (
        Window.partitionBy("order_city")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return sketches.select(
        "order_city",
        "week_start",
        "orders",
        F.hll_sketch_estimate("digest").alias("customers_1w"),
        F.hll_sketch_estimate(F.hll_union_agg("digest").over(four_week_window)).alias(
            "customers_4w"
        ),
    )


def estimate_active_customers_between(
    sketches: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate distinct customers per city over an inclusive range of weeks."""
    return (
        sketches.filter(F.col("week_start").between(first_week, last_week))
        .groupBy("order_city")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("digest")).alias("customers"),
        )
    )


@leaves_only_result
def basket_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per shop and month.

    Estimation takes a single pass and returns values from the group with a rank error of at most
    0.1%. Groups with a quantile too large for double precision fall back to exact quantiles.
    """
    keys = ["order_shop", "month_start"]
    valid_orders = filter_dated_orders(orders).filter(
        F.col("order_revenue").isNotNull()
    )
    fractions = [float(fraction) for fraction in TAIL_QUANTILES.values()]
    revenue = F.col("order_revenue").cast("double")
    approx_quantiles = F.percentile_approx(revenue, fractions, _QUANTILE_ACCURACY)
    group_stats = materialise(
        valid_orders.groupBy(*keys).agg(
            row_count().alias("orders"), approx_quantiles.alias("at")
        )
    )

    exceeds_precision = F.exists(
        "at", lambda amount: F.abs(amount) >= _MAX_EXACT_DOUBLE_AMOUNT
    )
    amount_type = orders.schema["order_revenue"].dataType
    estimates = group_stats.filter(~exceeds_precision).select(
        *keys,
        "orders",
        *(
            F.col("at")[i].cast(amount_type).alias(name)
            for i, name in enumerate(TAIL_QUANTILES)
        ),
    )
    fallback_groups = group_stats.filter(exceeds_precision).select(*keys)
    if fallback_groups.isEmpty():
        return estimates
    fallback_orders = lookup(valid_orders, fallback_groups, keys, "left_semi")
    return estimates.unionByName(
        exact_quantiles(
            fallback_orders, keys, "order_revenue", TAIL_QUANTILES, "orders"
        )
    )
