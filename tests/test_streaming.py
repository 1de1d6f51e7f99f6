"""Run each stream on small micro-batches, inject commit failures, and check the output as it goes."""

import os
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

import tillroll
from tests.odd_tables import CHANGE_SCHEMA, ORDER_SCHEMA, STAGED_SCHEMA
from tests.support import list_data_files, from_records, rows_of, stop_at_commit
from tillroll.jobs.csv_summary import REJECTED_LINES
from tillroll.jobs.order_store import SUMMARY
from tillroll.streaming import dedup, hourly, overdue, spells, totals
from tillroll.streaming.summary import watch_order_files

# Daylight saving time ends the following day in the session time zone.
START = datetime(2024, 11, 2, tzinfo=UTC)


def timestamp_at(hours):
    return START + timedelta(hours=hours)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that appends source records and runs a stream until it has caught up."""
    source_dir = str(tmp_path / "feed")

    def run_stream(start_query, schema, *records):
        df = from_records(spark, records, schema)
        if records:
            df.write.mode("append").parquet(source_dir)
        start_query(
            store, spark.readStream.schema(df.schema).parquet(source_dir)
        ).awaitTermination()

    return run_stream


@pytest.fixture
def change():
    change_ids = count(1)

    def make_change(order_id, hours, status, received=None, **columns):
        return {
            "change_id": next(change_ids),
            "op": "delete" if status == "delete" else "upsert",
            "changed_at": timestamp_at(hours),
            "received_at": timestamp_at(hours if received is None else received),
            "order_id": order_id,
            "order_type": None if status == "delete" else status,
            **columns,
        }

    return make_change


def test_streaming_summary_matches_batch_summary_after_restart(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    first_csv = "customer_id,dt,order_revenue\na,20240108,1\nb,20240101,2\na,bad,3\n"
    (landing_dir / "1.csv").write_text(first_csv)
    with stop_at_commit(after=True):
        watch_order_files(store, str(landing_dir)).awaitTermination()
    (landing_dir / "2.csv").write_text(
        "ORDER_REVENUE,dt,customer_id\n4,20240114,a\n5,19990101,a\n"
    )
    os.utime(landing_dir / "2.csv", (0, datetime(2020, 1, 1).timestamp()))
    (landing_dir / "3.csv").write_text("")
    watch_order_files(store, str(landing_dir)).awaitTermination()

    expected = tillroll.summarise_files(spark, str(landing_dir), print_rows=0)
    assert rows_of(store.read(SUMMARY)) == rows_of(expected.summary)
    assert rows_of(store.read(REJECTED_LINES)) == rows_of(expected.rejected)
    assert store.read(SUMMARY).count() == 3


@pytest.mark.parametrize("after_commit", [False, True])
def test_dedup_keeps_first_row_per_order_across_restarts(store, feed, after_commit):
    def run_batch(*rows):
        records = (
            dict(zip(("row_id", "order_id", "received_at"), row)) for row in rows
        )
        feed(dedup.pass_first_rows, STAGED_SCHEMA, *records)

    with stop_at_commit(after=after_commit):
        run_batch(
            (1, "7", timestamp_at(1)),
            (2, "7", timestamp_at(0)),
            (3, "07", timestamp_at(1)),
            (4, None, timestamp_at(1)),
            (5, None, timestamp_at(1)),
        )
    run_batch(
        (6, "7", timestamp_at(-99)),
        (8, "9", timestamp_at(999)),
        (7, "9", timestamp_at(999)),
        (9, None, timestamp_at(999)),
    )
    assert [row[0] for row in rows_of(store.read(dedup.DEDUPLICATED_ORDERS))] == [
        2,
        3,
        4,
        5,
        7,
        9,
    ]


def test_stream_raises_when_checkpoint_is_missing(store, feed):
    with store.transaction() as txn:
        txn.properties["last_stream_batch"] = 3
    with pytest.raises(RuntimeError, match="is lost"):
        feed(
            dedup.pass_first_rows,
            STAGED_SCHEMA,
            {"row_id": 1, "received_at": timestamp_at(0)},
        )


def test_totals_retract_updated_and_deleted_orders_and_ignore_stale_changes(
    store, feed, change
):
    def order_fields(customer, day, revenue):
        return {
            "customer_id": customer,
            "dt": date(2024, 1, day),
            "order_revenue": revenue,
        }

    def run_batch(*changes):
        feed(totals.track_weekly_totals, CHANGE_SCHEMA, *changes)
        columns = ("customer_id", F.day("week_start"), "orders", "placed", "revenue")
        return rows_of(totals.read_weekly_totals(store).select(*columns))

    placed = [
        change(n, 1, "Placed", **order_fields("a", day, n))
        for n, day in ((1, 1), (2, 2), (3, 8))
    ]
    assert run_batch(*placed, placed[0]) == [("a", 1, 2, 2, 3), ("a", 8, 1, 1, 3)]
    with stop_at_commit():
        run_batch(
            change(1, 2, "Delivered", **order_fields("b", 15, 10)),
            change(3, 5, "delete"),
        )
    assert run_batch(placed[0], change(3, 4, "Placed", **order_fields("a", 8, 3))) == [
        ("a", 1, 1, 1, 2),
        ("b", 15, 1, 0, 10),
    ]


def test_hourly_window_is_emitted_once_after_watermark_passes(store, feed, change):
    def run_batch(*changes):
        feed(hourly.count_changes_by_hour, CHANGE_SCHEMA, *changes)
        return rows_of(
            store.read(hourly.FINAL_HOURLY_COUNTS).select("hour_start", "changes")
        )

    replayed = change(1, 0.5, "Placed", received=6.5)
    future_dated = change(2, 500, "Placed", received=1)
    assert run_batch(future_dated, change(3, 0.2, "delete"), replayed) == []
    too_late = change(4, 0.9, "Placed", received=7)
    at_lateness_limit = change(5, 0.75, "Placed", received=6.75)
    assert run_batch(replayed, at_lateness_limit, too_late, too_late) == [
        (timestamp_at(0), 2)
    ]
    out_of_order = change(6, 0.1, "Placed")
    assert run_batch(too_late, out_of_order, change(7, 1, "Placed", received=7)) == [
        (timestamp_at(0), 2)
    ]

    hourly.finalise_open_hours(store)
    hourly.finalise_open_hours(store)
    assert run_batch() == [
        (timestamp_at(0), 2),
        (timestamp_at(1), 1),
        (timestamp_at(500), 1),
    ]
    assert rows_of(store.read(hourly.LATE_CHANGES).select("order_id")) == [(4,), (6,)]


def test_redelivered_change_is_deduplicated_within_batch_and_across_restarts(
    store, feed, change
):
    original = change(1, 0, "Placed", order_revenue=5)
    future_dated = change(2, 200, "Placed", received=0, order_revenue=1)
    batches = [
        [{**original, "received_at": timestamp_at(2)}, original],
        [
            {**original, "received_at": timestamp_at(5)},
            change(3, 100, "Placed", order_revenue=2),
        ],
        [{**original, "received_at": timestamp_at(101)}, future_dated, future_dated],
    ]
    for changes in batches:
        feed(hourly.count_changes_by_hour, CHANGE_SCHEMA, *changes)
    hourly.finalise_open_hours(store)
    counts_df = store.read(hourly.FINAL_HOURLY_COUNTS).select(
        "hour_start", "changes", "revenue"
    )
    assert rows_of(counts_df) == [
        (timestamp_at(0), 1, 5),
        (timestamp_at(100), 1, 2),
        (timestamp_at(200), 1, 1),
    ]
    assert store.read(hourly.LATE_CHANGES).isEmpty()


def test_overdue_alerts_update_as_stream_time_advances_and_late_changes_arrive(
    store, feed, change
):
    def run_batch(*changes):
        feed(overdue.alert_on_overdue_orders, CHANGE_SCHEMA, *changes)
        return rows_of(overdue.read_alerts(store))

    initial_changes = [
        change(1, 0, "Placed"),
        change(2, 0, "Placed"),
        change(2, 48, "Delivered"),
    ]
    assert (
        run_batch(*initial_changes, change(3, 40, "Placed"), change(3, -100, "delete"))
        == []
    )
    assert run_batch(change(9, 48.5, None)) == [(1, timestamp_at(0), None)]
    assert run_batch(
        change(1, 47, "Cancelled"), change(3, -400, "Placed"), *initial_changes
    ) == [(3, timestamp_at(-400), timestamp_at(-100))]


def test_late_order_merges_two_activity_sessions(store, feed):
    def date_at(offset):
        return date(2024, 1, 1) + timedelta(days=offset)

    def run_batch(*orders):
        records = (
            {"customer_id": c, "dt": date_at(n), "order_revenue": 1} for c, n in orders
        )
        feed(spells.track_spells, ORDER_SCHEMA, *records)
        return rows_of(spells.read_activity_sessions(store).drop("revenue"))

    assert run_batch(("a", 0), ("a", 56), ("b", 28), ("old", -200), (None, 999)) == [
        ("a", date_at(0), date_at(0), 1, True),
        ("a", date_at(56), date_at(56), 1, False),
        ("b", date_at(28), date_at(28), 1, False),
        ("old", date_at(-200), date_at(-200), 1, True),
    ]
    with stop_at_commit(after=True):
        run_batch(("a", 28), ("a", 28), ("b", 57))
    assert run_batch(("a", 10)) == [
        ("a", date_at(0), date_at(56), 5, False),
        ("b", date_at(28), date_at(28), 1, True),
        ("b", date_at(57), date_at(57), 1, False),
        ("old", date_at(-200), date_at(-200), 1, True),
    ]


@pytest.mark.parametrize(
    "start, names",
    [
        (totals.track_weekly_totals, ["current_orders", "weekly_totals"]),
        (overdue.alert_on_overdue_orders, ["alerts", "waiting_orders"]),
        (spells.track_spells, ["spells"]),
    ],
)
def test_single_row_batch_rewrites_one_bucket(store, feed, change, start, names):
    def make_order_change(n, hours, status):
        return change(n, hours, status, customer_id=f"c{n}", dt=date(2024, 10, 29))

    feed(
        start,
        CHANGE_SCHEMA,
        *(make_order_change(n, -90 * (n % 2), "Placed") for n in range(200)),
    )
    files_before = {name: list_data_files(store, name) for name in names}
    feed(start, CHANGE_SCHEMA, make_order_change(7, 1, "Delivered"))
    for name, files in files_before.items():
        assert len(files) > 8 and len(files - list_data_files(store, name)) == 1
