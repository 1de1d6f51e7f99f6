"""Test the repair, weekly close and partner release jobs against hand-computed results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.odd_tables import CHANGE_SCHEMA
from tests.support import (
    list_data_files,
    from_records,
    create_orders_df,
    rows_of,
    stop_at_commit,
)
from tillroll.jobs import journal, release, repair
from tillroll.sources.store import Store

MONDAY = date(2024, 1, 1)


def nth_monday(week_offset):
    return MONDAY + timedelta(weeks=week_offset)


def test_repair_logs_each_change_and_is_idempotent(spark, store, tmp_path):
    max_amount = "999999999999999"
    records = [
        {"customer_id": "ab", "order_shop": "S", "order_city": "Šiauliai"},
        {"customer_id": "ab", "order_shop": "s", "order_city": "Šiauliai"},
        {"customer_id": " AB", "order_shop": "S", "order_type": "  "},
        {
            "customer_id": "ab\t",
            "order_revenue": 5,
            "order_cost": 2,
            "order_date": "2/29/2024",
        },
        {
            "order_cost": max_amount,
            "order_profit": max_amount,
            "order_date": "2/30/2024",
        },
        {
            "order_revenue": 5,
            "order_cost": 5,
            "order_profit": 9,
            "order_date": "1/1/0000",
        },
        {"order_revenue": 5, "order_date": "1/2/2024", "dt": MONDAY},
    ]
    orders_df = create_orders_df(
        spark, [{"order_id": n, **row} for n, row in enumerate(records)]
    )
    with stop_at_commit():
        repair.repair_orders(store, orders_df)
    repair.repair_orders(store, orders_df)
    assert rows_of(store.read(repair.REPAIR_LOG)) == [
        (1, "order_city", "Šiauliai", "Šiauliai"),
        (1, "order_shop", "s", "S"),
        (2, "customer_id", " AB", "ab"),
        (2, "order_city", None, "Šiauliai"),
        (2, "order_type", "  ", None),
        (3, "dt", None, "2024-02-29"),
        (3, "order_profit", None, "3.0000"),
    ]
    rerun_store = Store(spark, str(tmp_path / "again"))
    repair.repair_orders(rerun_store, store.read(repair.REPAIRED))
    assert rerun_store.read(repair.REPAIR_LOG).isEmpty()
    assert rows_of(rerun_store.read(repair.REPAIRED)) == rows_of(
        store.read(repair.REPAIRED)
    )


def make_order(order_id, revenue, status="Delivered"):
    return {
        "order_id": order_id,
        "order_type": status,
        "dt": nth_monday(-1),
        "order_revenue": revenue,
    }


def make_change(change_id, received_week, order, op="upsert"):
    """Build a change received at the start of a UTC week. Higher IDs denote later changes."""
    start = datetime(2024, 1, 1, tzinfo=UTC)
    timestamps = {
        "changed_at": start,
        "received_at": start + timedelta(weeks=received_week),
    }
    return {"change_id": change_id, "op": op, **timestamps, **order}


def test_closed_weeks_are_immutable_and_changes_are_posted_once(spark, store):
    opening_df = create_orders_df(
        spark,
        [make_order(1, 10), make_order(1, 10), make_order(2, 7), make_order(None, 1)],
    )
    changes = [
        make_change(5, 0, make_order(1, 12)),
        make_change(6, 0, make_order(3, None)),
        make_change(4, 1, make_order(1, 99)),
        make_change(7, 1, make_order(2, 7, "Returned")),
        make_change(8, 3, {"order_id": 3}, "delete"),
    ]

    def run_close(records, through=None):
        journal.close_weeks(
            store, opening_df, from_records(spark, records, CHANGE_SCHEMA), through
        )
        return rows_of(
            journal.read_journal(store)["posting_week", "order_id", "orders", "revenue"]
        )

    first_postings = [(nth_monday(0), 1, -1, -8), (nth_monday(0), 3, 1, 0)]
    assert run_close(changes * 2, through=nth_monday(0)) == first_postings
    old_files = list_data_files(store, "journal")
    late_change = make_change(9, 0, make_order(4, 3))
    with stop_at_commit(after=True):
        run_close([*changes, late_change])
    later_postings = [
        (nth_monday(1), 2, -1, -7),
        (nth_monday(1), 4, 1, 3),
        (nth_monday(3), 3, -1, 0),
    ]
    assert run_close([*changes, late_change]) == first_postings + later_postings
    assert old_files < list_data_files(store, "journal")

    with pytest.raises(ValueError, match="do not reconcile"):
        run_close([make_change(10, 4, make_order(5, 1))])
    assert journal.read_journal(store).count() == 5


def test_release_rolls_up_small_groups_before_suppressing_them(spark, store):
    sales = [
        *((customer, "V", "1", "app", MONDAY) for customer in ("a", "", None)),
        *((customer, "V", "1", "web", MONDAY) for customer in ("b", " B")),
        ("c", "V", "1", None, MONDAY),
        ("d", "V", "2", "app", MONDAY),
        ("e", "V", "3", "app", MONDAY),
        ("f", "K", "4", "app", MONDAY),
        ("g", None, "5", "app", MONDAY),
        ("a", "V", "1", "app", nth_monday(1)),
        ("h", "V", "1", "app", None),
    ]
    columns = ("order_revenue", "customer_id", *release.BREAKDOWN_COLUMNS, "dt")
    orders_df = create_orders_df(
        spark, (dict(zip(columns, (10, *row))) for row in sales)
    )
    release.release_sales(store, orders_df, min_accounts=2)
    assert rows_of(store.read(release.RELEASE)) == [
        (1, MONDAY, "V", "1", "app", 2, 3, 30),
        (2, MONDAY, "V", "1", None, 2, 3, 30),
        (3, MONDAY, "V", None, None, 2, 2, 20),
        (4, MONDAY, None, None, None, 2, 2, 20),
    ]
    assert rows_of(store.read(release.WITHHELD)) == [(2, 20)]
