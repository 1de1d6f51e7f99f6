"""Each customer's history as a weekly series: gaps, trailing totals, streaks and trends.

Orders are first reduced to one row per customer and week. The calendar therefore bounds every
per-customer window and list below, however many orders the customer has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.functions.dates import add_weeks, week_start, weeks_between
from tillroll.functions.measures import sum_money, safe_divide, row_count
from tillroll.operators.joins import lookup
from tillroll.plans.summary import last_address
from tillroll.schema import MONEY_SUM_TYPE


def customer_week_window() -> WindowSpec:
    """A customer's weeks in date order."""
    return Window.partitionBy("customer_id").orderBy("week_start")


def filter_customer_orders(orders: DataFrame) -> DataFrame:
    """The orders that have a customer and a date, with their `week_start`."""
    kept = orders.filter(F.col("customer_id").isNotNull() & F.col("dt").isNotNull())
    return kept.withColumn("week_start", week_start("dt"))


def weekly_totals(orders: DataFrame, *extra_measures: Column) -> DataFrame:
    """`orders` and `revenue` for each customer and week with orders."""
    return (
        filter_customer_orders(orders)
        .groupBy("customer_id", "week_start")
        .agg(
            row_count().alias("orders"),
            sum_money("order_revenue").alias("revenue"),
            *extra_measures,
        )
    )


def latest_order_date(orders: DataFrame) -> Column:
    """The latest date of any customer's order, as a subquery."""
    return filter_customer_orders(orders).agg(F.max("dt")).scalar()


def fill_missing_weeks(orders: DataFrame) -> DataFrame:
    """A row for every week from each customer's first order to the latest week of all.

    A quiet week has 0 orders and revenue, and carries the last address forward.
    """
    weeks = weekly_totals(orders, last_address(orders))
    last_quiet_week = F.coalesce(
        F.date_sub(F.lead("week_start").over(customer_week_window()), 7),
        week_start(latest_order_date(orders)),
    )
    spans = weeks.withColumn(
        "quiet_weeks", weeks_between("week_start", last_quiet_week)
    )
    filled = spans.withColumn(
        "weeks_since_order", F.explode(F.sequence(F.lit(0), "quiet_weeks"))
    )
    has_orders = F.col("weeks_since_order") == 0
    return filled.select(
        "customer_id",
        add_weeks("week_start", "weeks_since_order").alias("week_start"),
        F.when(has_orders, F.col("orders")).otherwise(0).alias("orders"),
        F.when(has_orders, F.col("revenue")).otherwise(0).alias("revenue"),
        "weeks_since_order",
        "last_address",
    )


def compute_rolling_metrics(orders: DataFrame) -> DataFrame:
    """Four-week, twelve-week and running totals at each week with orders.

    Spans are calendar weeks, so a quiet week takes up its place in them.
    """
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("week_start"))
    four, twelve = (by_day.rangeBetween(-7 * (weeks - 1), 0) for weeks in (4, 12))
    return weekly_totals(orders).select(
        "customer_id",
        "week_start",
        F.sum("orders").over(four).alias("orders_4w"),
        F.sum("revenue").over(four).cast(MONEY_SUM_TYPE).alias("revenue_4w"),
        F.sum("orders").over(twelve).alias("orders_12w"),
        F.sum("revenue").over(twelve).cast(MONEY_SUM_TYPE).alias("revenue_12w"),
        row_count().over(twelve).cast("int").alias("active_weeks_12w"),
        F.sum("revenue").over(by_day).cast(MONEY_SUM_TYPE).alias("revenue_to_date"),
    )


def add_prior_week(orders: DataFrame) -> DataFrame:
    """Add to each order the date, orders and revenue of its customer's previous active week.

    Every order's own week is in the weekly series, so this as-of join is an equi-join to that
    series shifted by one row. The three columns are null if there is no earlier week.
    """
    shifted = weekly_totals(orders).select(
        "customer_id",
        "week_start",
        F.lag("week_start").over(customer_week_window()).alias("prior_week"),
        F.lag("orders").over(customer_week_window()).alias("prior_orders"),
        F.lag("revenue").over(customer_week_window()).alias("prior_revenue"),
    )
    rows = orders.withColumn("week_start", week_start("dt"))
    return lookup(rows, shifted, ["customer_id", "week_start"]).drop("week_start")


def find_order_streaks(orders: DataFrame) -> DataFrame:
    """Each customer's runs of consecutive weeks with orders; `ongoing` if one reaches the end."""
    # Going back one week per row lands on the same date for all weeks of a run.
    anchor = add_weeks("week_start", -F.row_number().over(customer_week_window()))
    runs = (
        weekly_totals(orders)
        .withColumn("anchor", anchor)
        .groupBy("customer_id", "anchor")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            row_count().cast("int").alias("weeks"),
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )
    )
    ongoing = F.col("last_week") == week_start(latest_order_date(orders))
    return runs.drop("anchor").withColumn("ongoing", ongoing)


def build_address_intervals(orders: DataFrame) -> DataFrame:
    """Each customer's weekly last address as intervals, the current one with a null `valid_to`.

    A week whose last address is null says nothing about a move and is ignored.
    """
    address = F.col("last_address")
    weeks = (
        weekly_totals(orders, last_address(orders))
        .filter(address.isNotNull())
        .withColumn(
            "moved", ~F.lag(address).over(customer_week_window()).eqNullSafe(address)
        )
        .withColumn("stay", F.count_if("moved").over(customer_week_window()))
    )
    stays = weeks.groupBy("customer_id", "stay", "last_address").agg(
        F.min("week_start").alias("week_start"),
        row_count().cast("int").alias("weeks_seen"),
    )
    return stays.select(
        "customer_id",
        F.col("week_start").alias("valid_from"),
        F.lead("week_start").over(customer_week_window()).alias("valid_to"),
        F.col("last_address").alias("address_id"),
        "weeks_seen",
    )


def _collect_sorted_weeks(orders: DataFrame) -> DataFrame:
    """One row per customer, with the array `weeks` of (week_start, revenue) in date order."""
    weeks = F.sort_array(F.collect_list(F.struct("week_start", "revenue")))
    return weekly_totals(orders).groupBy("customer_id").agg(weeks.alias("weeks"))


def compute_smoothed_spend(orders: DataFrame, weight: float = 0.3) -> DataFrame:
    """Exponentially smoothed revenue at each week with orders.

    The level starts at the first week's revenue. Each later calendar week, quiet or not, mixes
    in its own revenue with the given weight.
    """
    weeks = F.col("weeks")

    def next_level(levels: Column, week: Column) -> Column:
        elapsed = weeks_between(
            weeks[F.size(levels) - 1]["week_start"], week["week_start"]
        )
        faded = F.element_at(levels, -1) * F.pow(1 - weight, elapsed)
        return F.array_append(levels, faded + weight * week["revenue"].cast("double"))

    first_level = F.array(weeks[0]["revenue"].cast("double")).cast("array<double>")
    levels = F.aggregate(F.slice(weeks, 2, F.size(weeks)), first_level, next_level)
    series = _collect_sorted_weeks(orders).withColumn("spend_level", levels)
    return series.select(
        "customer_id", F.inline(F.arrays_zip("weeks", "spend_level"))
    ).select("customer_id", "weeks.*", "spend_level")


def _doubled_median(values: Column) -> Column:
    """The sum of the middle two values of a sorted array, which unlike their mean is exact."""
    size = F.size(values)
    return values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]


def detect_spend_anomalies(
    orders: DataFrame, min_weeks: int = 8, threshold: int = 6
) -> DataFrame:
    """Weeks whose revenue is more than `threshold` spreads from the customer's median week.

    The spread is the median absolute deviation, which the outliers themselves cannot inflate.
    Customers with fewer than `min_weeks` weeks with orders, or no spread, are not judged.
    """
    revenues = F.col("weeks.revenue")
    distances = F.transform(
        revenues, lambda revenue: F.abs(2 * revenue - F.col("median_x2"))
    )
    customers = (
        _collect_sorted_weeks(orders)
        .filter(F.size("weeks") >= min_weeks)
        .withColumn("ascending", F.sort_array(revenues))
        .withColumn("median_x2", _doubled_median(F.col("ascending")))
        .withColumn("distances_x2", F.sort_array(distances))
        .withColumn("spread_x4", _doubled_median(F.col("distances_x2")))
    )
    weeks = customers.select("customer_id", "median_x2", "spread_x4", F.inline("weeks"))
    deviation_x4 = 2 * (2 * F.col("revenue") - F.col("median_x2"))
    limit_x4 = F.when(F.col("spread_x4") > 0, threshold * F.col("spread_x4"))
    return weeks.filter(F.abs(deviation_x4) > limit_x4).select(
        "customer_id",
        "week_start",
        "revenue",
        (F.col("median_x2").cast("double") / 2).alias("median_revenue"),
        (F.col("spread_x4").cast("double") / 4).alias("spread"),
        safe_divide(deviation_x4, "spread_x4").alias("score"),
    )
