"""Test reports and jobs on small synthetic datasets against hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from math import log, sqrt
from pathlib import Path

import pytest

from tests.odd_tables import CHANGE_SCHEMA, FILE_SCHEMA, STAGED_SCHEMA, TRIAL_SCHEMA
from tests.support import from_records, create_orders_df, rows_of, stop_at_commit
from tillroll.jobs import erase, gate
from tillroll.jobs.order_store import SUMMARY
from tillroll.plans import (
    changes,
    customers,
    exports,
    queries,
    retention,
    survival,
    trials,
)
from tillroll.plans.summary import summarise
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.store import Store, Table

MONDAY = date(2024, 1, 1)


def day(offset):
    return MONDAY + timedelta(days=offset)


def timestamp_at(hours):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def order(customer, day_offset, revenue=1, **columns):
    dt = None if day_offset is None else day(day_offset)
    return {"customer_id": customer, "dt": dt, "order_revenue": revenue, **columns}


def test_header_drift_preserves_quoted_commas_and_whitespace(spark):
    contents = ['﻿"a,b",DT, dt,dt\r\n1', "", "order_source,Order_Type,dt,customer_id\n"]
    files = [{"file_id": i, "content": content} for i, content in enumerate(contents)]
    report = exports.detect_header_drift(from_records(spark, files, FILE_SCHEMA))
    assert rows_of(report.drop("missing_optional")) == [
        (0, 4, ["customer_id", "order_source", "order_type"], [" dt", "a,b"], False),
        (1, 0, ["customer_id", "dt", "order_source", "order_type"], [], False),
        (2, 4, [], [], True),
    ]


def test_reorder_survival_censors_open_intervals_at_last_date(spark):
    order_days = [
        ("a", 0),
        ("a", 0),
        ("a", 2),
        ("a", 10),
        ("b", 0),
        ("b", 5),
        ("c", 8),
        (None, 30),
    ]
    curve = survival.reorder_survival(
        create_orders_df(spark, [order(*row) for row in order_days])
    )
    assert rows_of(curve) == [
        (False, 0, 3, 0, 1, 1.0),
        (False, 5, 2, 0, 1, 1.0),
        (False, 8, 1, 1, 0, 0.0),
        (True, 2, 3, 1, 1, pytest.approx(2 / 3)),
        (True, 5, 1, 1, 0, 0.0),
    ]


def test_pre_period_spend_reduces_trial_lift_variance(spark):
    history = [
        order("b", 0, 4),
        order("b", 1, 6),
        order("a", 9, 99),
        order(None, 0, 99),
    ]
    outcomes = [("a", 1, 3), ("b", 1, 23), (None, 0, None), ("b", 0, 20), ("b", -1, 99)]
    rows = [
        {"customer_id": c, "dt": day(14), "offered": o, "revenue": r}
        for c, o, r in outcomes
    ]
    rows.append({"customer_id": "a", "dt": day(28), "offered": 1, "revenue": 5})
    lift_df = trials.compute_trial_lift(
        from_records(spark, rows, TRIAL_SCHEMA),
        create_orders_df(spark, history),
        day(0),
        day(8),
    )
    first, second = rows_of(
        lift_df.filter("measure = 'revenue'").drop("dt", "measure")
    )[::-1]
    assert first == pytest.approx((2, 2, 3, sqrt(200), 3, 0, True), abs=1e-6)
    assert second == (1, 0, None, None, None, None, True)


def test_gate_quarantines_entire_drifted_delivery_and_writes_rows_exactly_once(
    spark, store
):
    baseline = create_orders_df(
        spark, [{"order_shop": "x", "order_size": 1 + i % 2} for i in range(10)]
    )
    stable_rows = [
        {"received_at": timestamp_at(167), "order_shop": "x", "order_size": s}
        for s in "12" * 5
    ]
    drifted_rows = [
        {"received_at": timestamp_at(168), "order_shop": s, "order_size": "2"}
        for s in "yz"
    ]
    staged_df = from_records(spark, stable_rows + drifted_rows, STAGED_SCHEMA)
    with stop_at_commit(after=True):
        gate.gate_deliveries(store, staged_df, baseline)
    gate.gate_deliveries(store, staged_df, baseline)

    def expected_psi(delivery_counts, baseline_counts):
        p, q = (
            [(n + 0.5) / (sum(c) + len(c) / 2) for n in c]
            for c in (delivery_counts, baseline_counts)
        )
        return pytest.approx(sum((a - b) * log(a / b) for a, b in zip(p, q)), abs=1e-12)

    report = store.read(gate.DRIFT_REPORT).filter(
        "column_name IN ('order_shop', 'order_size')"
    )
    assert rows_of(report) == [
        (day(0), "order_shop", expected_psi([1], [1]), False),
        (day(0), "order_size", expected_psi([1], [1]), False),
        (day(7), "order_shop", expected_psi([0, 0, 2], [0, 10, 0]), True),
        (day(7), "order_size", expected_psi([0, 0, 2, 0], [0, 5, 5, 0]), True),
    ]
    assert rows_of(store.read(gate.HELD)) == rows_of(
        staged_df.filter("order_shop != 'x'")
    )
    assert rows_of(store.read(gate.RELEASED)) == rows_of(
        staged_df.filter("order_shop = 'x'")
    )


def test_erasure_removes_dormant_account_pii_and_is_idempotent(spark, store, tmp_path):
    order_days = [("Kept", 0), (" kept ", 10), ("gone", 9), ("GONE", None), ("due", 0)]
    order_days += [(None, 0), ("", 0)]
    orders = create_orders_df(spark, [order(*row, address_id=7) for row in order_days])
    pending = [from_records(spark, [{"customer_id": "DUE "}], STAGED_SCHEMA)]

    def run_erasure(target_store, source_df, summary):
        erase.erase_dormant_accounts(
            target_store, {"orders": source_df}, summary, pending, since=day(10)
        )
        return target_store.read(Table("orders")), target_store.read(SUMMARY)

    with stop_at_commit():
        run_erasure(store, orders, summarise(orders))
    erased_df, summary = run_erasure(store, orders, summarise(orders))
    assert rows_of(erased_df.select("customer_id", "address_id")) == [
        *[(None, None)] * 3,
        *((customer, 7) for customer in (None, " kept ", "Kept", "due")),
    ]
    pii_columns = erase.PERSONAL_COLUMNS
    assert rows_of(erased_df.drop(*pii_columns)) == rows_of(orders.drop(*pii_columns))
    assert rows_of(summary.select("customer_id")) == [(" kept ",), ("Kept",), ("due",)]
    all_files_df = spark.read.parquet(*map(str, Path(store.path).rglob("*.parquet")))
    assert all_files_df.filter("lower(customer_id) IN ('gone', '')").isEmpty()
    rerun_dfs = run_erasure(Store(spark, str(tmp_path / "again")), erased_df, summary)
    assert list(map(rows_of, rerun_dfs)) == [rows_of(erased_df), rows_of(summary)]


def test_cohort_retention_and_customer_flows(spark):
    order_days = [("a", 0), ("a", 1), ("a", 21), ("b", 6), ("b", 7), ("c", 8)]
    orders = create_orders_df(spark, [order(*row) for row in order_days])
    retention_rows = [row[:4] for row in rows_of(retention.cohort_retention(orders))]
    assert retention_rows == [
        *((day(0), age, 2, active) for age, active in enumerate([2, 1, 0, 1])),
        *((day(7), age, 1, active) for age, active in enumerate([1, 0, 0])),
    ]
    flows = retention.customer_flows(orders)
    flow_columns = ("new_customers", "retained", "reactivated", "lapsed")
    assert rows_of(flows.select("week_start", *flow_columns)) == [
        (day(0), 2, 0, 0, 0),
        (day(7), 1, 1, 0, 1),
        (day(14), 0, 0, 0, 2),
        (day(21), 0, 0, 1, 0),
    ]


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark):
    order_rows = [
        ("a", 0, 1),
        ("b", 1, 1),
        ("c", 2, 1),
        ("d", 3, 2),
        ("e", 4, 3),
        ("e", 4, 0),
    ]
    scores = customers.rfm_scores(
        create_orders_df(spark, [order(*row) for row in order_rows])
    )
    assert rows_of(scores.drop("orders", "revenue")) == [
        ("a", 4, 1, 1, 1),
        ("b", 3, 2, 1, 1),
        ("c", 2, 3, 1, 1),
        ("d", 1, 4, 1, 4),
        ("e", 0, 5, 5, 5),
    ]


def test_status_interval_closes_on_status_change_or_delete(spark):
    events = [
        ("upsert", "Placed"),
        ("upsert", "Placed"),
        ("delete", None),
        ("upsert", "Placed"),
    ]
    change_feed = [
        {
            "change_id": i,
            "op": op,
            "changed_at": timestamp_at(i),
            "order_id": 1,
            "order_type": status,
        }
        for i, (op, status) in enumerate(events)
    ]
    intervals = changes.status_intervals(
        from_records(spark, change_feed + change_feed[:1], CHANGE_SCHEMA)
    )
    assert rows_of(intervals.drop("order_id")) == [
        (0, "Placed", False, timestamp_at(0), timestamp_at(2)),
        (2, None, True, timestamp_at(2), timestamp_at(3)),
        (3, "Placed", False, timestamp_at(3), None),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.household_groups, queries.rfm_scores, queries.revenue_concentration],
)
def test_report_leaves_only_result_files_in_scratch_dir(spark, odd_dir, query):
    scratch_dir = Path(new_scratch_path(spark, "none")).parent
    files_before = set(scratch_dir.rglob("*.parquet"))
    result = query(spark, odd_dir)
    new_file_names = {
        file.name for file in set(scratch_dir.rglob("*.parquet")) - files_before
    }
    assert new_file_names == {Path(file).name for file in result.inputFiles()}
