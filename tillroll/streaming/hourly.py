"""Final hourly counts of order changes per shop and status.

The feed must arrive in `received_at` order, as that column determines when an hour is final. Unlike
a watermark on `changed_at`, this cutoff cannot be advanced by an incorrect event time, and whether
a change is late does not depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import (
    MICROS_PER_HOUR,
    more_than_hours_after,
    truncate_to_utc_hour,
)
from tillroll.functions.measures import sum_money
from tillroll.plans.changes import is_delete
from tillroll.sources.store import Store, Table, Transaction
from tillroll.streaming.sink import start_store_sink
from tillroll.streaming.state import deduplicate_across_batches, with_row_counts

FINAL_HOURLY_COUNTS = Table("final_hours")
OPEN_HOURLY_COUNTS = Table("open_hours")
LATE_CHANGES = Table("late_changes")

_DEDUP_KEYS = ("change_id",)
_GROUP_KEYS = ("hour_start", "order_shop", "order_type")
# Hours that start before this time, in epoch microseconds, have been published.
_OPEN_FROM_PROPERTY = "open_from"
_MIN_TIMESTAMP_MICROS = -(2**63)


def _is_published(tables: Transaction, hour_start: Column) -> Column:
    return F.unix_micros(hour_start) < tables.properties.get(
        _OPEN_FROM_PROPERTY, _MIN_TIMESTAMP_MICROS
    )


def _publish_final_hours(
    tables: Transaction, counts: DataFrame, cutoff_micros: int
) -> None:
    tables.properties[_OPEN_FROM_PROPERTY] = max(
        cutoff_micros, tables.properties.get(_OPEN_FROM_PROPERTY, _MIN_TIMESTAMP_MICROS)
    )
    is_final = _is_published(tables, F.col("hour_start"))
    tables.append(FINAL_HOURLY_COUNTS, counts.filter(is_final))
    tables.replace(OPEN_HOURLY_COUNTS, counts.filter(~is_final))


def _update_hourly_counts(
    tables: Transaction, batch: DataFrame, grace_hours: int
) -> None:
    changes = tables.scratch.keep(
        deduplicate_across_batches(batch, _DEDUP_KEYS, ["received_at"])
    )
    max_received_hour = changes.agg(
        F.max(F.unix_micros(truncate_to_utc_hour("received_at")))
    ).first()[0]
    if max_received_hour is None and tables.has(FINAL_HOURLY_COUNTS):
        return

    hour_start = truncate_to_utc_hour("changed_at")
    is_late = more_than_hours_after("received_at", "changed_at", grace_hours)
    is_excluded = is_late | _is_published(tables, hour_start) | ~F.col("counted")
    tables.append(LATE_CHANGES, changes.filter(is_excluded).drop("counted"))

    counts = changes.filter(~is_excluded & ~is_delete()).select(
        hour_start.alias("hour_start"),
        "order_shop",
        "order_type",
        F.lit(1).alias("changes"),
        F.col("order_revenue").alias("revenue"),
    )
    if tables.has(OPEN_HOURLY_COUNTS):
        counts = counts.unionByName(tables.read(OPEN_HOURLY_COUNTS))
    totals = counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("changes").alias("changes"), sum_money("revenue").alias("revenue")
    )
    cutoff_micros = (
        _MIN_TIMESTAMP_MICROS
        if max_received_hour is None
        else max_received_hour - grace_hours * MICROS_PER_HOUR
    )
    _publish_final_hours(tables, tables.scratch.keep(totals), cutoff_micros)


def count_changes_by_hour(
    store: Store,
    changes: DataFrame,
    *,
    grace_hours: int = 6,
    interval: str | None = None
) -> StreamingQuery:
    """Count deduplicated changes per hour, appending each hour to `FINAL_HOURLY_COUNTS` once final.

    Deletes are not counted. A change received more than `grace_hours` after its event time, or after
    its hour was published, goes to `LATE_CHANGES`. The first arrival of each `change_id` is kept.
    Deduplication state never expires, so a duplicate is never counted, however late it arrives.
    """
    stream_with_counts = with_row_counts(changes, _DEDUP_KEYS)
    apply_batch = partial(_update_hourly_counts, grace_hours=grace_hours)
    return start_store_sink(
        stream_with_counts, store, apply_batch, output_mode="update", interval=interval
    )


def finalise_open_hours(store: Store) -> None:
    """Publish the remaining open hours. Call after the feed has ended and its stream is stopped."""
    with store.transaction() as tables:
        counts = tables.read(OPEN_HOURLY_COUNTS)
        last_hour = counts.agg(F.max(F.unix_micros("hour_start"))).first()[0]
        if last_hour is not None:
            _publish_final_hours(tables, counts, last_hour + MICROS_PER_HOUR)
