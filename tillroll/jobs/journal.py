"""Run the weekly sales close, posting entries to an append-only journal.

A delivered order is booked by order id, shop and sales week. Each change is posted as a delta in
the week it was received. A late return therefore reduces the current week's totals, and the
figures reported for a closed week never change.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import format_date, to_utc_date, week_start
from tillroll.functions.measures import sum_money
from tillroll.operators.joins import lookup
from tillroll.plans.changes import (
    SEQUENCE_COLUMNS,
    is_delete,
    latest_change,
    get_latest_changes,
)
from tillroll.schema import DELIVERED
from tillroll.sources.scratch import CheckpointFn
from tillroll.sources.store import Store, Table

JOURNAL = Table("journal", "week")

BALANCE_KEYS = ("order_id", "order_shop", "sales_week")
MEASURE_COLUMNS = ("orders", "revenue", "profit")

_BOOKING_COLUMNS = (
    "op",
    "order_type",
    "order_shop",
    "dt",
    "order_revenue",
    "order_profit",
)
_LAST_CLOSED_WEEK_KEY = "last_closed_week"


def _build_bookings(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return orders.filter(F.col("order_type") == DELIVERED).select(
        *extra_columns,
        "order_id",
        "order_shop",
        week_start("dt").alias("sales_week"),
        F.lit(1).alias("orders"),
        F.col("order_revenue").alias("revenue"),
        F.col("order_profit").alias("profit"),
    )


def _compute_deltas(new: DataFrame, old: DataFrame, *keys: str) -> DataFrame:
    """Subtract the measures of `old` from `new` by key, dropping keys whose deltas are all zero."""
    reversals = old.withColumns({name: -F.col(name) for name in MEASURE_COLUMNS})
    money_sums = (sum_money(name).alias(name) for name in MEASURE_COLUMNS[1:])
    deltas = (
        new.unionByName(reversals)
        .groupBy(*keys)
        .agg(F.sum("orders").alias("orders"), *money_sums)
    )
    return deltas.filter("orders != 0 OR revenue != 0 OR profit != 0")


def _build_journal_entries(
    feed: DataFrame, bookings: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Compute the deltas that each `posting_week` of the feed adds to the existing bookings."""
    # Pre-aggregate to one row per order and week, so the number of weeks bounds each window's size.
    weekly_changes = feed.groupBy("order_id", "posting_week").agg(
        latest_change(*_BOOKING_COLUMNS).alias("latest")
    )
    order_window = Window.partitionBy("order_id").orderBy("posting_week")
    states = weekly_changes.select(
        "order_id", "posting_week", F.max("latest").over(order_window).alias("new")
    )
    states = checkpoint(states.withColumn("old", F.lag("new").over(order_window)))

    def build_state_bookings(state_column: str) -> DataFrame:
        orders = states.select("order_id", "posting_week", f"{state_column}.*").filter(
            ~is_delete()
        )
        return _build_bookings(orders, "posting_week")

    first_weeks = states.filter("old IS NULL").select("order_id", "posting_week")
    old_bookings = build_state_bookings("old").unionByName(
        lookup(bookings, first_weeks, ["order_id"], "inner")
    )
    return _compute_deltas(
        build_state_bookings("new"), old_bookings, "posting_week", *BALANCE_KEYS
    )


def find_unreconciled_balances(
    opening_orders: DataFrame, journal: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return balances where the opening orders plus the journal differ from the updated orders."""
    latest_changes = get_latest_changes(
        changes.select("order_id", *SEQUENCE_COLUMNS, *_BOOKING_COLUMNS)
    )
    unchanged_orders = lookup(
        opening_orders, latest_changes.select("order_id"), ["order_id"], "left_anti"
    )
    expected = _build_bookings(unchanged_orders).union(
        _build_bookings(latest_changes.filter(~is_delete()))
    )
    actual = _build_bookings(opening_orders).union(
        journal.select(*BALANCE_KEYS, *MEASURE_COLUMNS)
    )
    return _compute_deltas(expected, actual, *BALANCE_KEYS)


def close_weeks(
    store: Store,
    opening_orders: DataFrame,
    changes: DataFrame,
    through: date | None = None,
) -> None:
    """Append entries to `JOURNAL` for every open week in which a change was received.

    `opening_orders` is the snapshot before the change feed, and `changes` is the full feed to date.
    Weeks are in UTC, and those starting after `through` stay open. Replayed changes, stale changes
    and reruns post nothing. A late-arriving change for a closed week is posted with the next close.
    The transaction commits only if the resulting balances reconcile with the updated orders.
    """
    received_week = week_start(to_utc_date("received_at"))
    eligible_changes = (
        changes if through is None else changes.filter(received_week <= through)
    )
    with store.transaction() as tables:
        is_open = format_date(received_week) > tables.properties.get(
            _LAST_CLOSED_WEEK_KEY, ""
        )
        first_week, last_week = (
            eligible_changes.filter(is_open)
            .agg(F.min(received_week), format_date(F.max(received_week)))
            .first()
        )
        bookings = _build_bookings(opening_orders)
        if tables.has(JOURNAL):
            if last_week is None:
                return
            bookings = bookings.union(
                tables.read(JOURNAL).select(*BALANCE_KEYS, *MEASURE_COLUMNS)
            )

        feed = eligible_changes.withColumn(
            "posting_week", F.greatest(received_week, F.lit(first_week))
        )
        entries = _build_journal_entries(feed, bookings, tables.scratch.keep)
        tables.append(JOURNAL, entries.withColumn("week", format_date("posting_week")))
        if mismatch := find_unreconciled_balances(
            opening_orders, tables.read(JOURNAL), eligible_changes
        ).first():
            raise ValueError(f"the books do not reconcile, for example in {mismatch}")
        tables.properties[_LAST_CLOSED_WEEK_KEY] = last_week or ""


def read_journal(store: Store) -> DataFrame:
    """Read all journal entries with their `posting_week`, balance keys and measure deltas."""
    return store.read(JOURNAL).drop("week")
