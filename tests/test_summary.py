from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import tillroll
from tests.support import create_orders_df, get_physical_plan, rows_of, table
from tillroll.jobs.csv_summary import SUMMARY
from tillroll.plans import summary as summary_module
from tillroll.plans.queries import summary_preview
from tillroll.sources import tables

# Synthetic orders covering a week that spans New Year, ties, unparseable numbers, unexpected
# statuses and a null customer_id.
EXPORT_CSV = """\
customer_id,order_id,order_type,dt,order_revenue,order_profit,order_size,order_packaging_fee,\
discount_active,discount_amount,address_id,order_source,payment_source
a,8,Delivered,20201228,0.01,0.01,2,1.50,1,0.25,5,AndroidApp,Card
a,9,Returned,20210103,20.00,-2.00,2,0,1,0.50,8,iOSApp,Cash
a,10,Delivered,20210103,10.00,1.00,1,1.50,0,0,7,Web,Card
a,11,Placed,20210104,5.00,0.50,4,0,0,0,7,Web,Card
b,20,Delivered,20210105,oops,,3.9,,,,,Web,Card
b,21,Cancelled,20210106,8.00,2.00,1,-1.00,,,4,Web,Card
b,22,Delivered,20210107,,,2,,,,,,Cash
c,30,Delivered,20210105,0.0001,-0.0001,1,0,1,0,2,Web,Card
c,31,,20210105,0,0,1,0,-1,0,1,Web,Card
,40,Delivered,20210105,99.00,9.00,9,0,0,0,9,Web,Card
d,50,Delivered,20210230,1,1,1,0,0,0,1,Web,Card
"""
EXPECTED = {
    "customer_id": "a a b c",
    "dt": "20201228 20210104 20210104 20210104",
    "order_size_avg": "1.6667 4 2 1",
    "order_revenue_avg": "10.0033 5 8 0.0001",
    "discount_amount_avg": "0.25 0 null 0",
    "order_delivery_fee_avg": "0 0 0 0",
    "order_packaging_fee_avg": "1 0 -1 0",
    "order_revenue_sum": "30.01 5 8 0.0001",
    "order_profit_sum": "-0.99 0.5 2 -0.0001",
    "order_revenue_executed_avg": "5.005 0 0 0.0001",
    "order_revenue_placed_avg": "0 5 0 0",
    "order_revenue_returned_avg": "20 0 0 0",
    "order_profit_executed_avg": "0.505 0 0 -0.0001",
    "order_profit_placed_avg": "0 0.5 0 0",
    "order_profit_returned_avg": "-2 0 0 0",
    "order_size_executed_sum": "3 0 5 1",
    "order_size_placed_sum": "0 4 0 0",
    "order_size_returned_sum": "2 0 0 0",
    "discount_active": "1 0 null 0",
    "last_address": "7 7 null 1",
    "top_address": "8 7 null 2",
    "payment_source_top": "iOSApp Web Web Web",
    "order_count_w_delivery_fee": "0 0 0 0",
    "order_count_w_packaging_fee": "2 0 0 0",
}


def spelled(value):
    if value is None:
        return "null"
    return f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text(EXPORT_CSV)
    return str(path)


def test_summarise_files_end_to_end(spark, export, store, capsys):
    result = tillroll.summarise_files(spark, export, store.path, print_rows=2)
    column_values = [
        " ".join(map(spelled, values)) for values in zip(*rows_of(result.summary))
    ]
    assert list(zip(result.summary.columns, column_values)) == list(EXPECTED.items())
    assert [row.source_line[:4] for row in result.rejected.collect()] == ["d,50"]
    printed_lines = [
        line for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert [line.split("|")[1].strip() for line in printed_lines] == [
        "customer_id",
        "a",
        "a",
    ]

    with pytest.raises(Exception, match="20210230"):
        tillroll.summarise_files(spark, export, store.path, strict=True)
    assert rows_of(store.read(SUMMARY)) == rows_of(result.summary)


def test_summary_is_independent_of_row_order(spark, odd_dir):
    orders = tables.order_history(spark, odd_dir)
    shuffled_df = orders.repartition(7).sortWithinPartitions(F.rand(1))
    assert rows_of(tillroll.summarise(shuffled_df)) == rows_of(
        tillroll.summarise(orders)
    )


def test_summary_schema_is_independent_of_input_statuses_and_columns(spark, odd_dir):
    expected_dtypes = tillroll.summarise(tables.order_history(spark, odd_dir)).dtypes
    minimal_df = table(
        spark,
        [("a", "20240103", "Lost", "Web")],
        "customer_id string, dt string, order_type string, order_source string",
    )
    summary = tillroll.summarise(minimal_df)
    assert summary.dtypes == expected_dtypes
    assert rows_of(summary) == [("a", "20240101", *[0] * 19, "Web", 0, 0)]


def test_summary_accepts_custom_date_column_status_labels_and_measures(spark):
    order = {
        "customer_id": "a",
        "order_date": "20240103",
        "order_type": "Lost",
        "order_size": 4,
    }
    summary = tillroll.summarise(
        create_orders_df(spark, [order]),
        date_column="order_date",
        status_labels={"Lost": "lost"},
        extra_measures=[F.max("order_size").alias("largest")],
    )
    assert rows_of(summary.select("dt", "order_size_lost_sum", "largest")) == [
        ("20240101", 4, 4)
    ]
    assert summary.columns[-1] == "largest"


def test_summary_plan_prunes_columns_and_avoids_buffering_groups(spark, sample_dir):
    plan = get_physical_plan(
        tillroll.summarise(tables.order_history(spark, sample_dir))
    )
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") <= 3
    for unexpected in (
        "order_city",
        "order_cost",
        "Python",
        "ObjectHashAggregate",
        "Window",
    ):
        assert unexpected not in plan


def test_bucketed_summary_matches_default_with_single_shuffle(
    spark, odd_dir, monkeypatch
):
    orders = tables.order_history(spark, odd_dir)
    expected_df = tillroll.summarise(orders)
    bucketed_df = summary_module.summarise_bucketed(orders, buckets=3)
    assert get_physical_plan(bucketed_df).count("Exchange") == 1
    assert bucketed_df.dtypes == expected_df.dtypes
    assert rows_of(bucketed_df) == rows_of(expected_df)

    monkeypatch.setattr(summary_module, "SHARE_ROWS", 50)
    monkeypatch.setattr(summary_module, "MAX_SHARE_ROWS", 5)
    skewed_df = summary_module.summarise_bucketed(orders, buckets=3)
    assert "Union" in get_physical_plan(skewed_df)
    assert rows_of(skewed_df) == rows_of(expected_df)


def test_summary_preview_prints_sorted_rows(spark, odd_dir, capsys):
    page = [
        (row.customer_id, row.dt) for row in summary_preview(spark, odd_dir).collect()
    ]
    lines = [
        line.split("|") for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert page == sorted(page)
    assert [cells[2] for cells in lines[1:]] == [week for _, week in page]
