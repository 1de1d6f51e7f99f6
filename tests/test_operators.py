import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import tillroll
from tests.support import get_physical_plan, rows_of, settings, table
from tillroll.operators.aggregate import collect_distinct_values
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup
from tillroll.operators.modes import compute_modes
from tillroll.operators.ordered import (
    SLICE_COLUMN,
    add_lag_or_lead,
    add_running_totals,
    assign_range_slices,
)
from tillroll.operators.quantiles import exact_quantiles


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_group_aggregates_use_default_names_or_aliases_and_reject_unknown_columns(
    spark,
):
    df = table(spark, [("a", 1), ("a", 2), (None, None)], "key string, size int")
    sums_df = tillroll.group_sum(df, ["key"], ["size"])
    assert sums_df.columns == ["key", "size_sum"]
    assert rows_of(sums_df) == [(None, None), ("a", 3)]
    with pytest.raises(AnalysisException):
        tillroll.group_sum(df, ["key"], ["sise"])
    means_df = tillroll.group_avg(df, ["key"], {"size": "basket"}, "string")
    assert means_df.columns == ["key", "basket"]
    assert rows_of(means_df) == [(None, None), ("a", "1.5")]


def test_pivot_infers_values_and_disambiguates_column_names(spark, tmp_path):
    statuses = ["Placed"] * 3 + ["PLACED"] * 2 + [None, "", "a.b", "Key"]
    rows = [(1, status, 2) for status in statuses] + [(2, "Placed", None)]
    df = table(spark, rows, "key int, s string, n int")
    counts_df = tillroll.pivot_count(df, ["key"], "s")
    assert counts_df.columns == [
        "key",
        "Placed",
        "PLACED_2",
        "null",
        "empty",
        "Key_2",
        "a.b",
    ]
    assert rows_of(counts_df) == [
        (1, 3, 2, 1, 1, 1, 1),
        (2, 1, None, None, None, None, None),
    ]
    counts_df.write.parquet(str(tmp_path / "counts"))

    assert rows_of(tillroll.pivot_sum(df, ["key"], "s", "n"))[0] == (
        1,
        6,
        4,
        2,
        2,
        2,
        2,
    )
    means_df = tillroll.pivot_avg(df, ["key"], "s", "n", ["Placed", "Returned"])
    assert get_physical_plan(means_df).count("Exchange") == 1
    assert rows_of(means_df) == [(1, 2.0, None), (2, None, None)]


def test_too_many_pivot_values_raise_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 values"):
        collect_distinct_values(spark.range(6), "id", limit=5)


def test_modes_match_python_reference(spark):
    rng = random.Random(1)
    keys = (rng.choice([None, rng.randrange(900)]) for _ in range(6000))
    rows = [
        (key, rng.choice([None, 1, 2]), rng.choice([None, "", "a"])) for key in keys
    ]

    def mode(values):
        counts = Counter(values)
        return max(counts, key=lambda value: (counts[value], value is not None, value))

    df = table(spark, rows, "key int, number int, text string").repartition(5)
    modes_df = compute_modes(df, ["key"], {"number": "top_number", "text": "top_text"})
    assert {row[0]: row[1:] for row in rows_of(modes_df)} == {
        key: tuple(map(mode, zip(*values)))
        for key, values in grouped((row[0], row[1:]) for row in rows).items()
    }
    assert tillroll.group_mode(df, ["key"], "text").columns == ["key", "mode(text)"]


def test_join_metrics_keeps_matching_keys_and_null_metrics(spark):
    left_df = table(spark, [("a", 1), ("b", 2), (None, 3)], "key string, x int")
    right_df = table(spark, [("a", None), ("c", 5), (None, 6)], "key string, y int")
    assert rows_of(tillroll.join_metrics([left_df, right_df], ["key"])) == [
        ("a", 1, None)
    ]


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 997).alias("key")
    text = F.sha1(F.col("id").cast("string")).alias("text")
    df = spark.range(0, 60_000, numPartitions=8).select(key, text)
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(df, counts_df, ["key"])
        totals_df = joined_df.groupBy("key").agg(
            F.count("text"), F.max("count"), F.max("text")
        )
        counts_by_key = {row[0]: row[1:3] for row in totals_df.collect()}
    assert "skew=true" in get_physical_plan(totals_df)
    assert counts_by_key[None] == (20_000, 20_000)


def test_running_totals_span_slice_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (n, Decimal(rng.choice([5, 5, 5, rng.randrange(-99, 99)])) / 4)
        for n in range(400)
    ]
    order_by = [F.desc("amount"), "id"]
    sliced_df = assign_range_slices(
        table(spark, rows, "id int, amount decimal(19,4)"), order_by, slices=7
    )
    assert (
        max(count for _, count in rows_of(sliced_df.groupBy(SLICE_COLUMN).count()))
        < 150
    )

    totals_df = add_running_totals(
        sliced_df, order_by, {"place": F.lit(1), "running": F.col("amount")}
    )
    ids, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    assert rows_of(totals_df.select("place", "id", "running")) == list(
        zip(range(1, 401), ids, accumulate(amounts))
    )


def test_lag_and_lead_span_slice_boundaries_and_empty_slices(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([5, 5, rng.randrange(30)]), n, rng.choice([None, n]))
        for n in range(300)
    ]
    sliced_df = assign_range_slices(
        table(spark, rows, "key int, at int, value int"), ["key", "at"], 12
    )
    filtered_df = sliced_df.filter("key != 5 OR at < 40 OR at > 250")
    result_df = add_lag_or_lead(
        filtered_df, "key", ["at"], "value", "before", following=False
    )
    result_df = add_lag_or_lead(
        result_df, "key", ["at"], "value", "after", following=True
    )

    expected = {}
    filtered_rows = (
        (key, (at, value)) for key, at, value in rows if key != 5 or not 40 <= at <= 250
    )
    for group_rows in grouped(filtered_rows).values():
        positions, values = zip(*group_rows)
        expected.update(zip(positions, zip((None, *values), (*values[1:], None))))
    assert {
        row[0]: row[1:] for row in rows_of(result_df.select("at", "before", "after"))
    } == expected


def test_exact_quantiles_match_python_reference(spark):
    rng = random.Random(4)
    samplers = (
        lambda: 0,
        lambda: 10**19 - rng.randint(1, 9),
        lambda: rng.randint(-(10**6), 10**6),
    )
    keys = (
        rng.choice([None, "hot", "hot", str(rng.randrange(60))]) for _ in range(2000)
    )
    rows = [(key, Decimal(rng.choice(samplers)()) / 10**4) for key in keys]
    probabilities = {name: Fraction(name) for name in ("0", "1/3", "19/20", "1")}
    df = table(spark, [*rows, ("only null", None)], "key string, amount decimal(19,4)")
    quantiles_df = exact_quantiles(df, ["key"], "amount", probabilities)
    assert {row[0]: row[1:] for row in rows_of(quantiles_df)} == {
        key: (
            len(values),
            *(
                sorted(values)[max(math.ceil(p * len(values)), 1) - 1]
                for p in probabilities.values()
            ),
        )
        for key, values in grouped(rows).items()
    }


def test_exact_quantiles_handle_skewed_bucket_spanning_slices(spark):
    amount = (10**12 + F.col("id") * 7 % 9000).alias("amount")
    df = spark.range(9000).select(F.lit("hot").alias("key"), amount)
    probabilities = {name: Fraction(name) for name in ("0", "1/4", "1/2", "8/9", "1")}
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_partition_conf):
        actual = rows_of(exact_quantiles(df, ["key"], "amount", probabilities))
    assert actual == [
        ("hot", 9000, *(10**12 + offset for offset in (0, 2249, 4499, 7999, 8999)))
    ]


@pytest.mark.parametrize("edges_per_chunk", [7, 10_000])
def test_connected_components_handle_long_chains_and_star_graphs(
    spark, edges_per_chunk
):
    rng = random.Random(5)
    nodes = rng.sample(range(-1000, 1000), 260)
    chain = nodes[:150]
    star = nodes[150:220]
    pairs = nodes[220:]
    edges = [*zip(chain, chain[1:]), *zip(pairs[::2], pairs[1::2])]
    edges += [(star[0], node) for node in star]
    edges += [*edges[:9], (5000, None), (5001, 5001)]
    edges_df = table(spark, rng.sample(edges, len(edges)), "x int, y int")

    labels = rows_of(connected_components(edges_df, "x", "y", edges_per_chunk))
    nodes_by_component = grouped((component, node) for node, component in labels)
    expected = [chain, star, *zip(pairs[::2], pairs[1::2])]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
