"""Trading reports by shop, city, channel and period. Null dimension values form their own group."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, week_start
from tillroll.functions.measures import count_status, sum_money, safe_divide, row_count
from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans.series import filter_customer_orders
from tillroll.plans.summary import fee_count
from tillroll.schema import DELIVERED, RETURNED

BASKET_PERCENTILES = {
    f"p{percent}": Fraction(percent, 100) for percent in (25, 50, 75, 95)
}


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a non-null `dt`, and add `week_start` and `month_start`."""
    return orders.filter(F.col("dt").isNotNull()).withColumns(
        {"week_start": week_start("dt"), "month_start": month_start("dt")}
    )


def compute_weekly_shop_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue, margin, return rate and first orders by shop and week.

    The return rate's denominator is the number of delivered or returned orders.
    """
    revenue = sum_money("order_revenue")
    profit = sum_money("order_profit")
    return (
        filter_dated_orders(orders)
        .groupBy("order_shop", "week_start")
        .agg(
            row_count().alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            revenue.alias("revenue"),
            sum_money("order_cost").alias("cost"),
            profit.alias("profit"),
            safe_divide(profit, revenue).alias("margin"),
            safe_divide(
                count_status(RETURNED), count_status(DELIVERED, RETURNED)
            ).alias("return_rate"),
            F.count_if(F.col("first_order_active") == 1).alias("first_orders"),
        )
    )


def shop_week_comparison(orders: DataFrame) -> DataFrame:
    """Compute each shop's week-over-week and year-over-year (52-week) revenue growth.

    Growth is null unless the shop had positive revenue in the exact comparison week.
    """
    weekly_revenue = (
        filter_dated_orders(orders)
        .groupBy("order_shop", "week_start")
        .agg(sum_money("order_revenue").alias("revenue"))
    )
    shop_window = Window.partitionBy("order_shop").orderBy(F.unix_date("week_start"))

    def revenue_weeks_ago(weeks_ago: int) -> Column:
        return F.max("revenue").over(
            shop_window.rangeBetween(-7 * weeks_ago, -7 * weeks_ago)
        )

    def growth_since(name: str) -> Column:
        return F.when(
            F.col(name) > 0, safe_divide(F.col("revenue") - F.col(name), name)
        )

    with_prior_revenue = weekly_revenue.withColumns(
        {
            "previous_revenue": revenue_weeks_ago(1),
            "year_ago_revenue": revenue_weeks_ago(52),
        }
    )
    return with_prior_revenue.withColumns(
        {
            "week_growth": growth_since("previous_revenue"),
            "year_growth": growth_since("year_ago_revenue"),
        }
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, customers, revenue and profit by month, city and shop, with all subtotals.

    `depth` is the number of dimensions a row is grouped by, which distinguishes a subtotal from a
    null city or shop.
    """
    levels = ("month_start", "order_city", "order_shop")
    # Pre-aggregate by customer so that the rollup expands these rows instead of every order.
    customer_totals = (
        filter_dated_orders(orders)
        .groupBy(*levels, "customer_id")
        .agg(
            row_count().alias("orders"),
            sum_money("order_revenue").alias("revenue"),
            sum_money("order_profit").alias("profit"),
        )
    )
    totals = customer_totals.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        sum_money("revenue").alias("revenue"),
        sum_money("profit").alias("profit"),
    )
    return totals.select("depth", *levels, "orders", "customers", "revenue", "profit")


def rank_top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by profit per shop and week, breaking ties by lowest id.

    Spark pushes the rank filter down as a per-task limit before the window shuffle, so all rows
    for a shop and week never have to fit in a single task.
    """
    totals = (
        filter_customer_orders(orders)
        .filter(F.col("order_shop").isNotNull())
        .groupBy("order_shop", "week_start", "customer_id")
        .agg(
            row_count().alias("orders"),
            sum_money("order_profit").alias("profit"),
            sum_money("order_revenue").alias("revenue"),
        )
    )
    shop_week_window = Window.partitionBy("order_shop", "week_start")
    rank_window = shop_week_window.orderBy(F.desc("profit"), "customer_id")
    return (
        totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "order_shop",
            "week_start",
            "place",
            "customer_id",
            "orders",
            "profit",
            "revenue",
        )
    )


def basket_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact quartiles and 95th percentile of order value per channel and week."""
    dated_orders = filter_dated_orders(orders)
    keys = ["order_source", "week_start"]
    return exact_quantiles(
        dated_orders, keys, "order_revenue", BASKET_PERCENTILES, count_name="orders"
    )


def discount_comparison(orders: DataFrame) -> DataFrame:
    """Compare discounted and full-price orders per week. A null flag gives a null `discounted`."""

    def mean(name: str) -> Column:
        return safe_divide(F.sum(f"order_{name}"), F.count(f"order_{name}")).alias(
            f"{name}_avg"
        )

    weekly_order_count = F.sum(row_count()).over(Window.partitionBy("week_start"))
    return (
        filter_dated_orders(orders)
        .groupBy("week_start", (F.col("discount_active") != 0).alias("discounted"))
        .agg(
            row_count().alias("orders"),
            safe_divide(row_count(), weekly_order_count).alias("order_share"),
            *map(mean, ("size", "revenue", "profit")),
            sum_money("discount_amount").alias("discount_total"),
        )
    )


def fee_incidence(orders: DataFrame, band_width: int = 10) -> DataFrame:
    """Compute the charge count and total amount of each fee by city and order value band."""
    floored_revenue = F.floor("order_revenue").cast("bigint")
    band_start = floored_revenue - F.pmod(floored_revenue, F.lit(band_width))
    return (
        orders.filter(F.col("order_revenue").isNotNull())
        .groupBy("order_city", band_start.alias("band_start"))
        .agg(
            row_count().alias("orders"),
            fee_count("delivery_fee"),
            fee_count("packaging_fee"),
            sum_money("order_delivery_fee").alias("delivery_fees"),
            sum_money("order_packaging_fee").alias("packaging_fees"),
        )
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Compute orders, returns, revenue and order share by month, channel and payment method.

    The payment column also contains free-text error messages, so its cardinality per month and
    channel is unbounded. Channel totals therefore come from a join instead of a window.
    """
    dated_orders = filter_dated_orders(orders)
    keys = ["month_start", "order_source"]
    method_totals = dated_orders.groupBy(*keys, "payment_source").agg(
        row_count().alias("orders"),
        count_status(RETURNED).alias("returned_orders"),
        sum_money("order_revenue").alias("revenue"),
    )
    channel_totals = dated_orders.groupBy(*keys).agg(
        row_count().alias("channel_orders")
    )
    share = safe_divide("orders", "channel_orders").alias("order_share")
    return lookup(method_totals, channel_totals, keys, "inner").select(
        *method_totals.columns, share
    )


def frequent_addresses(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find addresses, such as pickup points, with at least `min_share` of orders with an address.

    Each task shuffles only one integer id and one count per address, which is cheap enough to
    compute `orders_estimate` exactly.
    """
    orders_with_address = orders.filter(F.col("address_id").isNotNull())
    counts = orders_with_address.groupBy("address_id").agg(
        row_count().alias("orders_estimate")
    )
    with_total = counts.withColumn(
        "total_orders", orders_with_address.agg(row_count()).scalar()
    )
    return with_total.filter(
        safe_divide("orders_estimate", "total_orders") >= min_share
    )
