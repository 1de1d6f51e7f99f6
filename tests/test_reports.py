"""Compare reports without reference SQL to plain Python, and test boundary cases for the rest."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    create_orders_df,
    get_physical_plan,
    rows_of,
)
from tillroll.jobs import digests
from tillroll.operators.queries import pivot_discovered_statuses
from tillroll.plans import (
    audits,
    changes,
    customers,
    estimates,
    queries,
    series,
    spend_index,
    trading,
)
from tillroll.sources import tables
from tillroll.sqlfiles import load_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def history(spark, request):
    return tables.order_history(spark, request.getfixturevalue(request.param))


def floor_to_monday(day):
    return day - timedelta(days=day.weekday())


def brute_force_households(order_rows):
    addresses_by_customer = defaultdict(set)
    customers_by_address = defaultdict(set)
    revenue = Counter()
    for customer, address, amount in order_rows:
        if customer is not None:
            revenue[customer] += amount or 0
            if address is not None:
                addresses_by_customer[customer].add(address)
                customers_by_address[address].add(customer)
    household_rows = {}
    for root in sorted(revenue):
        members, frontier = set(), {root} - set(household_rows)
        while frontier:
            members |= frontier
            addresses = {
                address
                for member in frontier
                for address in addresses_by_customer[member]
            }
            frontier = {
                neighbour
                for address in addresses
                for neighbour in customers_by_address[address]
            } - members
        total = sum(revenue[member] for member in members)
        household_rows.update(
            {member: (member, root, len(members), total) for member in members}
        )
    return sorted(household_rows.values())


def test_households_match_breadth_first_search(history):
    order_rows = rows_of(history.select("customer_id", "address_id", "order_revenue"))
    assert rows_of(customers.households(history)) == brute_force_households(order_rows)


def test_households_handle_chains_isolated_customers_and_null_customer_ids(spark):
    order_rows = [
        (f"chain{n:02}", address, 1)
        for n in range(40)
        for address in (100 + n, 101 + n)
    ]
    order_rows += [("x", None, 2), ("y", None, None), ("p", 1, 3), ("q", 1, 4)]
    order_rows += [(None, 1, 9), (None, 100, 9)]
    columns = ("customer_id", "address_id", "order_revenue")
    orders_df = create_orders_df(spark, [dict(zip(columns, row)) for row in order_rows])
    assert rows_of(customers.households(orders_df)) == brute_force_households(
        order_rows
    )


def test_spend_index_matches_python_reference(history):
    spend = Counter()
    for customer, day, revenue in rows_of(
        history.select("customer_id", "dt", "order_revenue")
    ):
        if customer is not None and day is not None:
            spend[customer, floor_to_monday(day)] += revenue or 0
    positive_spend = {key: revenue for key, revenue in spend.items() if revenue > 0}

    def fit_factors(axis, fixed_factors):
        revenues, factor_sums = Counter(), Counter()
        for key, revenue in positive_spend.items():
            revenues[key[axis]] += float(revenue)
            factor_sums[key[axis]] += fixed_factors[key[1 - axis]]
        return {group: revenues[group] / factor_sums[group] for group in revenues}

    indexes = {week: 1.0 for _, week in positive_spend}
    for _ in range(20):
        indexes = fit_factors(1, fit_factors(0, indexes))
    mean = sum(indexes.values()) / len(indexes)

    expected = []
    for week in sorted(indexes):
        revenues = [
            revenue for key, revenue in positive_spend.items() if key[1] == week
        ]
        expected.append(
            (week, len(revenues), sum(revenues), pytest.approx(indexes[week] / mean))
        )
    assert rows_of(spend_index.like_for_like_index(history)) == expected


def test_approximate_quantiles_are_input_values_within_rank_tolerance(spark, odd_dir):
    rng = random.Random(1)
    amounts = (Decimal(rng.randrange(10**7)) / 10**4 for _ in range(30_000))
    large_group = [
        {"order_shop": "big", "dt": date(2024, 5, 1), "order_revenue": a}
        for a in amounts
    ]
    orders_df = tables.order_history(spark, odd_dir).unionByName(
        create_orders_df(spark, large_group)
    )
    groups = defaultdict(list)
    for shop, day, revenue in rows_of(
        orders_df.select("order_shop", "dt", "order_revenue")
    ):
        if day is not None and revenue is not None:
            groups[shop, day.replace(day=1)].append(revenue)

    quantile_rows = rows_of(estimates.basket_quantiles(orders_df))
    assert Counter(row[:2] for row in quantile_rows) == Counter(groups.keys())
    for shop, month, count, *quantiles in quantile_rows:
        values = sorted(groups[shop, month])
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_digests_estimate_active_customers_for_any_week_range(spark, odd_dir, store):
    large_city_df = spark.range(90_000).select(
        (F.col("id") % 50_000).cast("string").alias("customer_id"),
        F.lit("Large").alias("order_city"),
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") / 2000).cast("int")).alias(
            "dt"
        ),
    )
    orders_df = (
        tables.order_history(spark, odd_dir)
        .select(*large_city_df.columns)
        .unionByName(large_city_df)
    )
    customers_by_city_week = defaultdict(list)
    for customer, city, day in rows_of(orders_df.dropna(subset=["customer_id", "dt"])):
        customers_by_city_week[city, floor_to_monday(day)].append(customer)

    def approx_distinct(city, last_week, num_weeks):
        weekly_customers = (
            customers_by_city_week.get((city, last_week - timedelta(weeks=n)), [])
            for n in range(num_weeks)
        )
        return pytest.approx(len(set().union(*weekly_customers)), rel=0.04)

    digests.write_digests(store, orders_df.filter("dt < '2024-01-15'"))
    digests_df = digests.write_digests(store, orders_df.filter("dt >= '2024-01-08'"))
    assert {
        row[:2]: row[2:]
        for row in rows_of(estimates.estimate_active_customers(digests_df))
    } == {
        key: (len(customer_ids), approx_distinct(*key, 1), approx_distinct(*key, 4))
        for key, customer_ids in customers_by_city_week.items()
    }
    last_week = date(2024, 2, 5)
    six_weeks_df = estimates.estimate_active_customers_between(
        digests_df, date(2024, 1, 1), last_week
    )
    assert rows_of(six_weeks_df.filter("order_city = 'Large'")) == [
        ("Large", 84_000, approx_distinct("Large", last_week, 6))
    ]


def test_pivot_discovered_statuses_counts_every_order(spark, odd_dir):
    orders_df = tables.order_history(spark, odd_dir).select(
        "customer_id", "dt", "order_type"
    )
    expected = Counter(
        (customer, day and f"{floor_to_monday(day):%Y%m%d}", status or "null")
        for customer, day, status in rows_of(orders_df)
    )
    pivoted_df = pivot_discovered_statuses(spark, odd_dir)
    statuses = [name.removesuffix("_2") for name in pivoted_df.columns[2:]]
    assert expected == {
        (customer, week, status): count
        for customer, week, *counts in rows_of(pivoted_df)
        for status, count in zip(statuses, counts)
        if count is not None
    }


def test_status_intervals_are_independent_of_slice_count(spark, odd_dir):
    intervals_df = changes.status_intervals(
        tables.order_changes(spark, odd_dir), slices=25
    )
    assert_matches_sql(intervals_df, load_sql("plans", "order_status_history"), odd_dir)


def test_duplicates_with_same_text_in_different_columns_conflict(spark):
    versions = [
        {"order_city": "ab"},
        {"order_shop": "ab"},
        {"order_city": "a", "order_shop": "b"},
    ]
    orders_df = create_orders_df(
        spark, [{"order_id": 1, **version} for version in versions * 2]
    )
    assert rows_of(audits.find_duplicate_orders(orders_df)) == [
        (1, 6, 3, True, None, None, None)
    ]


def test_tier_starts_when_preceding_cumulative_share_reaches_threshold(spark):
    revenues = {"a": 80, "b": "7.5", "c": "7.5", "d": 5, "e": 0, "f": -3}
    orders_df = create_orders_df(
        spark, [{"customer_id": c, "order_revenue": r} for c, r in revenues.items()]
    )
    ranked_df = customers.revenue_concentration(orders_df).select(
        "place", "customer_id", "tier"
    )
    assert rows_of(ranked_df) == [
        (1, "a", "A"),
        (2, "b", "B"),
        (3, "c", "B"),
        (4, "d", "C"),
    ]


def test_weekly_spend_exactly_at_threshold_is_not_an_anomaly(spark):
    last_week_spend = {"at": "10.65", "over": "10.6501"}
    orders = [
        {
            "customer_id": customer,
            "dt": date(2024, 1, 1) + timedelta(weeks=n),
            "order_revenue": revenue,
        }
        for customer, last_revenue in last_week_spend.items()
        for n, revenue in enumerate(
            ["9.9", "9.95", "9.95", "10", "10.1", "10.1", "10.15", last_revenue]
        )
    ]
    anomalies_df = series.detect_spend_anomalies(create_orders_df(spark, orders))
    stats_df = anomalies_df.select("customer_id", "median_revenue", "spread")
    assert rows_of(stats_df) == [("over", 10.05, 0.1)]


def test_top_customers_apply_partial_window_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        trading.rank_top_customers(tables.order_history(spark, sample_dir))
    )
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        queries.rolling_customer_metrics,
        queries.address_history,
        queries.smoothed_weekly_spend,
        queries.spend_anomalies,
        queries.order_gap_audit,
    ],
)
def test_series_query_scans_once_and_partially_aggregates_before_shuffle(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2
    assert "partial_" in plan.rpartition("Exchange")[2]
