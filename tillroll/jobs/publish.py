"""Publish the weekly summary as a table partitioned by week, in full or for a range of weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import row_count
from tillroll.jobs.order_store import SUMMARY
from tillroll.operators.periods import parse_business_date
from tillroll.plans.summary import SUMMED_COLUMNS, summarise
from tillroll.sources.store import Store


def publish_summary(store: Store, orders: DataFrame) -> None:
    """Overwrite the entire stored summary with one computed from `orders`."""
    with store.transaction() as tables:
        tables.replace(SUMMARY, summarise(orders))


def backfill_summary(
    store: Store, orders: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute the weeks whose Monday falls between `start_date` and `end_date`, inclusive.

    Only those weeks' orders are read. Partitions in the range that no longer have orders are
    deleted, and the files of all other partitions are left untouched.
    """
    first_monday = start_date + timedelta(days=-start_date.weekday() % 7)
    last_sunday = end_date + timedelta(days=6 - end_date.weekday())
    mondays = (
        first_monday + timedelta(weeks=n)
        for n in range((end_date - first_monday).days // 7 + 1)
    )
    partitions = {monday.isoformat().replace("-", "") for monday in mondays}
    orders_in_range = orders.filter(
        parse_business_date(orders).between(first_monday, last_sunday)
    )
    with store.transaction() as tables:
        tables.replace(SUMMARY, summarise(orders_in_range), partitions)


def summarize_stored_weeks(store: Store) -> DataFrame:
    """Return the row count, total revenue and total profit for each stored week."""
    totals = [F.sum(f"{name}_sum").alias(f"{name}_sum") for name in SUMMED_COLUMNS]
    return (
        store.read(SUMMARY)
        .groupBy("dt")
        .agg(row_count().alias("summary_rows"), *totals)
    )
