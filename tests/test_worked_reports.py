"""Test the reports on a small synthetic shop dataset against hand-computed results."""

from decimal import Decimal

import pytest

from tests.odd_tables import LEGACY_COLUMNS, STAGED_SCHEMA
from tests.support import from_records, create_orders_df, rows_of
from tests.test_worked_examples import day, timestamp_at
from tillroll.plans import queries

_COLUMNS = "order_id customer_id dt order_revenue order_type order_shop order_source address_id"
_ORDERS = [
    (1, "a", day(0), 10, "Delivered", "x", "Web", 1),
    (2, "a", day(6), 20, "Returned", "x", "App", 2),
    (3, "a", day(7), None, "Delivered", "x", "App", None),
    (4, "a", day(28), -0.01, "Placed", "x", "Web", 2),
    (5, "a", day(35), 40, "Delivered", None, "Web", 1),
    (6, "b", day(21), 5, "Delivered", "x", None, 3),
    (6, "b", day(21), 5, "Delivered", "x", None, 3),
    (7, None, day(1), 7, "Delivered", "x", "Web", None),
    (8, "b", None, 100, "Delivered", "x", "Web", None),
]
# Additional column values, keyed by column name and then by order_id.
_DETAILS = {
    "order_cost": {1: 6, 2: 15, 7: 3},
    "order_profit": {1: 4, 2: 5.02, 7: 4.01},
    "discount_active": {1: 2, 2: 0},
    "discount_amount": {1: 3, 2: 1},
    "order_delivery_fee": {6: 2, 7: -1},
    "payment_source": {1: "Card"},
    "order_date": {1: "01/01/2024", 2: "7/1/2024"},
    "days_since_last_order": {1: -1, 2: 6, 3: 2, 4: 21},
    "first_order_active": {1: 1, 4: 1},
}
_LEGACY_ORDER = (9, "b", day(-7), 1, "Delivered", "x", "App", 9)
_STAGED_COLUMNS = "row_id received_at order_id customer_id order_type order_revenue dt"
_STAGED_ROWS = [
    (1, timestamp_at(0), "01", "a", "Delivered", "10.00004", "20240101"),
    (2, timestamp_at(168), "1", "a", "Delivered", "10.0", "20240107"),
    (3, timestamp_at(168), "1", "a", "Placed", "10", "20240108"),
    (4, timestamp_at(167), None, "a", None, None, "20240101"),
    (5, timestamp_at(0), "9", "a", None, None, "2024-01-01"),
    (6, timestamp_at(0), "003", "a", "Delivered", "n/a", "20240108"),
]

W0, W1, W2, W3, W4, W5 = (day(7 * week) for week in range(6))
JAN, FEB = day(0), day(31)

EXPECTED = {
    "dense_customer_weeks": [
        ("a", W0, 2, 30, 0, 2),
        ("a", W1, 1, 0, 0, None),
        ("a", W2, 0, 0, 1, None),
        ("a", W3, 0, 0, 2, None),
        ("a", W4, 1, -0.01, 0, 2),
        ("a", W5, 1, 40, 0, 1),
        ("b", W3, 2, 10, 0, 3),
        ("b", W4, 0, 0, 1, 3),
        ("b", W5, 0, 0, 2, 3),
    ],
    "rolling_customer_metrics": [
        ("a", W0, 2, 30, 2, 30, 1, 30),
        ("a", W1, 3, 30, 3, 30, 2, 30),
        ("a", W4, 2, -0.01, 4, 29.99, 3, 29.99),
        ("a", W5, 2, 39.99, 5, 69.99, 4, 69.99),
        ("b", W3, 2, 10, 2, 10, 1, 10),
    ],
    "prior_week_lookup": [
        *((*order[:3], None, None, None) for order in _ORDERS[:2]),
        (3, "a", day(7), W0, 2, 30),
        (4, "a", day(28), W1, 1, 0),
        (5, "a", day(35), W4, 1, -0.01),
        *((*order[:3], None, None, None) for order in _ORDERS[5:]),
    ],
    "ordering_streaks": [
        ("a", W0, W1, 2, 3, 30, False),
        ("a", W4, W5, 2, 2, 39.99, True),
        ("b", W3, W3, 1, 2, 10, False),
    ],
    "address_history": [
        ("a", W0, W5, 2, 2),
        ("a", W5, None, 1, 1),
        ("b", W3, None, 3, 1),
    ],
    "smoothed_weekly_spend": [
        ("a", W0, 30, 30),
        ("a", W1, 0, 21),
        ("a", W4, -0.01, 7.2),
        ("a", W5, 40, 17.04),
        ("b", W3, 10, 10),
    ],
    "channel_switch_matrix": [
        ("App", "Web", 1, 1, 1),
        ("Web", "App", 1, 1, 0.5),
        ("Web", "Web", 1, 1, 0.5),
    ],
    "customer_lifetime_summary": [
        ("a", day(0), day(35), 5, 4, 69.99, 9.02, 4, 1, "Web"),
        ("b", day(-7), day(21), 3, 2, 11, 0, 0, 3, None),
    ],
    "shop_weekly_summary": [
        (None, W5, 1, 1, 40, 0, 0, 0, 0, 0),
        ("x", W0, 3, 1, 37, 24, 13.03, 13.03 / 37, 1 / 3, 1),
        ("x", W1, 1, 1, 0, 0, 0, None, 0, 0),
        ("x", W3, 2, 1, 10, 0, 0, 0, 0, 0),
        ("x", W4, 1, 1, -0.01, 0, 0, 0, None, 1),
    ],
    "shop_week_comparison": [
        (None, W5, 40, None, None, None, None),
        ("x", W0, 37, None, None, None, None),
        ("x", W1, 0, 37, None, -1, None),
        ("x", W3, 10, None, None, None, None),
        ("x", W4, -0.01, 10, None, -1.001, None),
    ],
    "revenue_rollup": [
        (0, None, None, None, 8, 2, 86.99, 13.03),
        (1, JAN, None, None, 7, 2, 46.99, 13.03),
        (1, FEB, None, None, 1, 1, 40, 0),
        (2, JAN, None, None, 7, 2, 46.99, 13.03),
        (2, FEB, None, None, 1, 1, 40, 0),
        (3, JAN, None, "x", 7, 2, 46.99, 13.03),
        (3, FEB, None, None, 1, 1, 40, 0),
    ],
    "basket_percentiles": [
        (None, W3, 2, 5, 5, 5, 5),
        ("App", W0, 1, 20, 20, 20, 20),
        ("Web", W0, 2, 7, 7, 10, 10),
        ("Web", W4, 1, -0.01, -0.01, -0.01, -0.01),
        ("Web", W5, 1, 40, 40, 40, 40),
    ],
    "discount_comparison": [
        (W0, None, 1, 1 / 3, None, 7, 4.01, 0),
        (W0, False, 1, 1 / 3, None, 20, 5.02, 1),
        (W0, True, 1, 1 / 3, None, 10, 4, 3),
        (W1, None, 1, 1, None, None, None, 0),
        (W3, None, 2, 1, None, 5, None, 0),
        (W4, None, 1, 1, None, -0.01, None, 0),
        (W5, None, 1, 1, None, 40, None, 0),
    ],
    "fee_incidence": [
        (None, -10, 1, 0, 0, 0, 0),
        (None, 0, 3, 2, 0, 3, 0),
        *((None, band, 1, 0, 0, 0, 0) for band in (10, 20, 40, 100)),
    ],
    "payment_mix": [
        (JAN, None, None, 2, 0, 10, 1),
        (JAN, "App", None, 2, 1, 20, 1),
        (JAN, "Web", None, 2, 0, 6.99, 2 / 3),
        (JAN, "Web", "Card", 1, 0, 10, 1 / 3),
        (FEB, "Web", None, 1, 0, 40, 1),
    ],
    "frequent_addresses": [(1, 2, 6), (2, 2, 6), (3, 2, 6)],
    "order_gap_audit": [
        ("a", day(7), 1, 2, False),
        ("a", day(28), 21, 21, True),
        ("a", day(35), 7, None, False),
    ],
    "order_consistency_audit": [
        (None, W5, 1, 0, 0, 0),
        ("x", W0, 3, 1, 2, 1),
        ("x", W1, 1, 0, 0, 0),
        ("x", W3, 2, 0, 0, 0),
        ("x", W4, 1, 0, 0, 0),
    ],
    "missing_shop_days": [
        ("x", day(2), day(5), 4),
        ("x", day(8), day(20), 13),
        ("x", day(22), day(27), 6),
    ],
    "reconcile_resent_orders": [
        (1, 3, 1, "changed"),
        (3, 6, 1, "same"),
        (9, 5, 0, "new"),
    ],
    "late_arrival_report": [
        (day(0), 2, 0, 0, 0),
        (day(6), 1, 6, 0, 0),
        (day(7), 2, 1, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    def build_order(row):
        details = {name: by_id.get(row[0]) for name, by_id in _DETAILS.items()}
        return dict(zip(_COLUMNS.split(), row)) | details

    staged_records = [dict(zip(_STAGED_COLUMNS.split(), row)) for row in _STAGED_ROWS]
    tables = {
        "order_history": create_orders_df(spark, map(build_order, _ORDERS)),
        "legacy_orders": create_orders_df(spark, [build_order(_LEGACY_ORDER)]).select(
            LEGACY_COLUMNS
        ),
        "raw_orders": from_records(spark, staged_records, STAGED_SCHEMA),
    }
    data_dir = tmp_path_factory.mktemp("shop")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def round_rows(rows):
    def round_value(value):
        return round(float(value), 9) if isinstance(value, Decimal | float) else value

    return [tuple(map(round_value, row)) for row in rows]


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    assert round_rows(rows_of(getattr(queries, name)(spark, shop))) == round_rows(
        EXPECTED[name]
    )


def test_deduplication_compares_order_ids_as_strings_and_keeps_null_ids(spark, shop):
    latest_df = queries.latest_order_rows(spark, shop).select("row_id", "deliveries")
    assert rows_of(latest_df) == [(1, 1), (3, 2), (4, 1), (5, 1), (6, 1)]


def test_column_profile_handles_mixed_and_all_null_columns(spark, shop):
    profile = queries.column_profile(spark, shop).filter(
        "column_name IN ('order_id', 'order_shop')"
    )
    assert rows_of(profile) == [
        ("order_id", 1, 4, 3, "1", 2),
        ("order_shop", 6, 0, None, None, 0),
    ]
