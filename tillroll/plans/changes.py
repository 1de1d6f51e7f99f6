"""Queries over the change data capture (CDC) feed, where each change is an order's full post-image.

Changes to an order are sequenced by `changed_at` and then `change_id`, regardless of arrival order.
A replayed change is an exact duplicate of the original row.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.dates import to_utc_date, week_start
from tillroll.operators.ordered import add_lag_or_lead, assign_range_slices
from tillroll.operators.quantiles import exact_quantiles
from tillroll.schema import DELIVERED, PLACED
from tillroll.sources.scratch import leaves_only_result, materialise

SEQUENCE_COLUMNS = ("changed_at", "change_id")

LEAD_TIME_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def is_delete() -> Column:
    """Check whether a change is a delete. Any other operation is an upsert."""
    return F.col("op") == "delete"


def latest_change(*columns: str) -> Column:
    """Aggregate a group to its latest change, as a struct of `SEQUENCE_COLUMNS` and `columns`."""
    return F.max(F.struct(*SEQUENCE_COLUMNS, *map(as_column, columns)))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, representing its current state."""
    payload_columns = [
        name for name in changes.columns if name not in (*SEQUENCE_COLUMNS, "order_id")
    ]
    latest = changes.groupBy("order_id").agg(
        latest_change(*payload_columns).alias("_latest")
    )
    return latest.select("order_id", "_latest.*")


@leaves_only_result
def status_intervals(changes: DataFrame, slices: int | None = None) -> DataFrame:
    """Build an SCD Type 2 history of order statuses and deletes; current rows have null `valid_to`.

    An interval is identified by its first change. The feed is split into range slices, so an order
    can have any number of changes.
    """
    status = F.struct(
        F.when(~is_delete(), F.col("order_type")).alias("order_type"),
        is_delete().alias("deleted"),
    )
    status_events = changes.select(
        "order_id", *SEQUENCE_COLUMNS, status.alias("status")
    ).distinct()
    sliced = assign_range_slices(status_events, ["order_id", *SEQUENCE_COLUMNS], slices)

    with_previous = add_lag_or_lead(
        sliced, "order_id", SEQUENCE_COLUMNS, "status", "before", following=False
    )
    is_transition = ~F.col("status").eqNullSafe(F.col("before"))
    transitions = materialise(with_previous.filter(is_transition).drop("before"))
    intervals = add_lag_or_lead(
        transitions,
        "order_id",
        SEQUENCE_COLUMNS,
        "changed_at",
        "valid_to",
        following=True,
    )
    return intervals.select(
        "order_id",
        "change_id",
        "status.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


@leaves_only_result
def delivery_lead_times(changes: DataFrame) -> DataFrame:
    """Compute exact quantiles of the time from an order's first placement to its first delivery.

    Orders are grouped by the shop and UTC week in which they were placed. Orders that were not
    delivered after being placed are excluded.
    """

    def first_change_to(status: str) -> Column:
        change = F.struct(*SEQUENCE_COLUMNS, "order_shop")
        return F.min(F.when(F.col("order_type") == status, change)).alias(
            status.lower()
        )

    orders = (
        changes.filter(~is_delete() & F.col("order_type").isin(PLACED, DELIVERED))
        .groupBy("order_id")
        .agg(first_change_to(PLACED), first_change_to(DELIVERED))
    )
    placed_at = F.col("placed.changed_at")
    delivered_at = F.col("delivered.changed_at")
    lead_times = orders.filter(delivered_at >= placed_at).select(
        "placed.order_shop",
        week_start(to_utc_date(placed_at)).alias("week_start"),
        (F.unix_seconds(delivered_at) - F.unix_seconds(placed_at)).alias("seconds"),
    )
    keys = ["order_shop", "week_start"]
    return exact_quantiles(
        materialise(lead_times), keys, "seconds", LEAD_TIME_QUANTILES, "orders"
    )
