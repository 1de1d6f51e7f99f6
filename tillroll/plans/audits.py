"""Data quality checks for stored orders: duplicates, inconsistencies and missing days."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.measures import row_count
from tillroll.plans.series import filter_customer_orders
from tillroll.plans.trading import filter_dated_orders
from tillroll.schema import MONEY_SUM_TYPE

PROFIT_TOLERANCE = Decimal("0.01")


def _row_fingerprint(df: DataFrame) -> list[Column]:
    """Return a 128-bit row hash in two columns. xxhash64 skips nulls, so null flags are included."""
    columns = [as_column(name) for name in df.columns]
    hash_inputs = [*columns, *(column.isNull() for column in columns)]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_half_{seed}") for seed in (1, 2)
    ]


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicated order ids, flagged as `conflicting` if their rows differ in any column.

    Rows are compared by fingerprint to avoid shuffling the full table. Partial aggregation reduces
    any number of exact duplicates to one row per task before the shuffle.
    """
    versions = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "order_revenue", *_row_fingerprint(orders))
        .agg(row_count().alias("_copies"))
    )
    revenue_with_duplicates = F.col("order_revenue") * F.col("_copies").cast(
        "decimal(18,0)"
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("_copies").alias("row_count"),
            row_count().alias("versions"),
            (row_count() > 1).alias("conflicting"),
            F.sum(revenue_with_duplicates)
            .cast(MONEY_SUM_TYPE)
            .alias("counted_revenue"),
            F.min("order_revenue").alias("min_revenue"),
            F.max("order_revenue").alias("max_revenue"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_order_gap_violations(orders: DataFrame) -> DataFrame:
    """Find customer-days with a wrong or null `days_since_last_order`, or a wrong first-order flag.

    Each customer's earliest day is skipped, since their older orders may not be stored.
    """
    customer_days = (
        filter_customer_orders(orders)
        .groupBy("customer_id", "dt")
        .agg(
            F.max("days_since_last_order").alias("stated_gap"),
            (F.count_if(F.col("first_order_active") == 1) > 0).alias("claims_first"),
        )
    )
    previous_day = F.lag("dt").over(Window.partitionBy("customer_id").orderBy("dt"))
    is_violation = ~F.col("stated_gap").eqNullSafe(F.col("actual_gap")) | F.col(
        "claims_first"
    )
    return (
        customer_days.withColumn("actual_gap", F.datediff("dt", previous_day))
        .filter(F.col("actual_gap").isNotNull() & is_violation)
        .select("customer_id", "dt", "actual_gap", "stated_gap", "claims_first")
    )


def _matches_date_string(text: Column, date: Column) -> Column:
    """Check whether `text` is `date` formatted as month/day/year, with optional leading zeros."""
    year = F.lpad(F.year(date).cast("string"), 4, "0")
    months, days = (
        (part.cast("string"), F.lpad(part.cast("string"), 2, "0"))
        for part in (F.month(date), F.dayofmonth(date))
    )
    return text.isin(
        *(F.concat_ws("/", month, day, year) for month in months for day in days)
    )


def count_consistency_violations(orders: DataFrame) -> DataFrame:
    """Count orders with inconsistent profit, discount or date columns per shop and week.

    A comparison that evaluates to null is not counted as a violation.
    """
    profit_error = F.col("order_revenue") - F.col("order_cost") - F.col("order_profit")
    flag = F.col("discount_active")
    is_invalid_discount = ~flag.isin(0, 1) | (
        (flag == 0) & (F.col("discount_amount") > 0)
    )
    return (
        filter_dated_orders(orders)
        .groupBy("order_shop", "week_start")
        .agg(
            row_count().alias("orders"),
            F.count_if(F.abs(profit_error) > PROFIT_TOLERANCE).alias("profit_faults"),
            F.count_if(is_invalid_discount).alias("discount_faults"),
            F.count_if(~_matches_date_string(F.col("order_date"), F.col("dt"))).alias(
                "date_faults"
            ),
        )
    )


def missing_shop_days(orders: DataFrame) -> DataFrame:
    """Find date ranges with no orders between each shop's first and last order dates."""
    active_days = orders.select("order_shop", "dt").dropna().distinct()
    next_day = F.lead("dt").over(Window.partitionBy("order_shop").orderBy("dt"))
    gaps = active_days.select(
        "order_shop",
        F.date_add("dt", 1).alias("first_day"),
        F.date_sub(next_day, 1).alias("last_day"),
        (F.datediff(next_day, "dt") - 1).alias("days"),
    )
    return gaps.filter(F.col("days") > 0)
