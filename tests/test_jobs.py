from datetime import UTC, date, datetime
from unittest import mock

from pyspark.sql import functions as F

from tests.odd_tables import CHANGE_SCHEMA, FILE_SCHEMA, STAGED_SCHEMA
from tests.support import (
    assert_matches_sql,
    list_data_files,
    from_records,
    joined_rows,
    create_orders_df,
    rows_of,
    stop_at_commit,
)
from tillroll.functions.dates import is_malformed_date
from tillroll.jobs import erase, ingest, merge, order_store, publish, validate
from tillroll.jobs.order_store import ORDERS, SUMMARY
from tillroll.plans.summary import summarise
from tillroll.sources import tables
from tillroll.sources.csv_files import parse_file_contents
from tillroll.sources.orders import (
    build_order_layout,
    split_rejected,
    cast_order_lines,
    cast_orders,
)
from tillroll.sources.store import Snapshot, Table
from tillroll.sqlfiles import load_sql


def order(order_id, day, revenue, customer_id="a"):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "dt": date(2024, 1, day),
        "order_revenue": revenue,
    }


def timestamp_at(hour):
    return datetime(2024, 2, 1, hour, tzinfo=UTC)


def read_revenues(store):
    return rows_of(store.read(SUMMARY).select("customer_id", "dt", "order_revenue_sum"))


def test_backfill_overwrites_only_weeks_in_range(spark, store):
    publish.publish_summary(
        store, create_orders_df(spark, [order(n, n, 1) for n in (1, 8, 21, 22)])
    )
    old_files = list_data_files(store, "summary")
    corrected_df = create_orders_df(spark, [order(n, n, 5) for n in (1, 21, 22)])

    with stop_at_commit():
        publish.backfill_summary(
            store, corrected_df, date(2024, 1, 2), date(2024, 1, 15)
        )
    assert list_data_files(store, "summary") == old_files

    publish.backfill_summary(store, corrected_df, date(2024, 1, 2), date(2024, 1, 15))
    assert read_revenues(store) == [
        ("a", "20240101", 1),
        ("a", "20240115", 5),
        ("a", "20240122", 1),
    ]
    assert len(list_data_files(store, "summary") & old_files) == 2


def test_deliveries_are_idempotent_and_summary_matches_full_recompute(
    spark, odd_dir, store
):
    history_df = order_store.with_string_order_id(tables.order_history(spark, odd_dir))
    staged_df = tables.raw_orders(spark, odd_dir)
    first_df = staged_df.filter("row_id < 300")
    second_df = staged_df.filter("row_id >= 300")
    order_store.create_store(store, history_df)
    assert order_store.apply_delivery(store, "first", first_df)
    with stop_at_commit():
        order_store.apply_delivery(store, "second", second_df)
    assert order_store.apply_delivery(store, "second", second_df)
    assert not order_store.apply_delivery(store, "first", first_df)
    order_store.create_store(store, history_df)

    typed_df = cast_orders(staged_df).withColumn("dt", F.try_to_date("dt", "yyyyMMdd"))
    accepted_df = typed_df.filter("period_start IS NOT NULL")
    all_orders_df = history_df.unionByName(accepted_df.select(history_df.columns))
    assert rows_of(store.read(SUMMARY)) == rows_of(summarise(all_orders_df))
    assert rows_of(store.read(order_store.DELIVERIES)) == [("first",), ("second",)]
    rejected_df = store.read(order_store.REJECTED_ROWS).drop("delivery")
    assert rows_of(rejected_df) == rows_of(staged_df.filter(is_malformed_date("dt")))


def test_add_orders_recomputes_only_affected_customer_week(spark, store):
    history_df = create_orders_df(
        spark, [order(1, 1, 1), order(2, 1, 1, "b"), order(3, 8, 1)]
    )
    order_store.create_store(store, history_df)
    with store.transaction() as txn:
        sentinel = F.lit(99).cast("decimal(19,4)")
        txn.replace(
            SUMMARY, txn.read(SUMMARY).withColumn("order_revenue_sum", sentinel)
        )
    old_files = list_data_files(store, "summary")

    with store.transaction() as txn:
        order_store.add_orders(txn, create_orders_df(spark, [order(4, 7, 2)]))
    assert read_revenues(store) == [
        ("a", "20240101", 3),
        ("a", "20240108", 99),
        ("b", "20240101", 99),
    ]
    assert len(list_data_files(store, "summary") & old_files) == 1


def test_add_orders_rewrites_only_affected_bucket(spark, store):
    history_df = create_orders_df(spark, [order(n, 1, 1, f"c{n}") for n in range(40)])
    order_store.create_store(store, history_df, buckets=4)
    old_files = list_data_files(store, "summary")
    with store.transaction() as txn:
        order_store.add_orders(txn, create_orders_df(spark, [order(40, 2, 2, "c7")]))

    assert (
        len(old_files) == 4 and len(list_data_files(store, "summary") & old_files) == 3
    )
    assert len(store.unused_folders()) == 1
    assert read_revenues(store) == sorted(
        (f"c{n}", "20240101", 3 if n == 7 else 1) for n in range(40)
    )


def test_single_order_upsert_reads_one_bucket_per_table(spark, store):
    def upsert_order(order_id, revenue):
        change = {
            "change_id": revenue,
            "op": "upsert",
            "changed_at": timestamp_at(revenue),
        }
        changes = [change | order(order_id, 1 + order_id % 28, revenue, f"c{order_id}")]
        merge.merge_changes(store, from_records(spark, changes, CHANGE_SCHEMA))

    history = [order(n, 1 + n % 28, 1, f"c{n}") for n in range(101)]
    order_store.create_store(store, create_orders_df(spark, history[:100]), buckets=2)
    upsert_order(3, 2)
    with store.transaction() as txn:
        order_store.add_orders(txn, create_orders_df(spark, history[100:]))
    with mock.patch.object(
        Snapshot, "_read_folders", autospec=True, side_effect=Snapshot._read_folders
    ) as read_spy:
        upsert_order(100, 5)

    calls = (call.args[1:] for call in read_spy.call_args_list)
    buckets_read = {
        (table.name, f.partition("/")[2]) for table, folders in calls for f in folders
    }
    assert sorted(name for name, _ in buckets_read) == [
        "order_index",
        "orders",
        "summary",
    ]
    assert sum(revenue for _, _, revenue in read_revenues(store)) == 99 + 2 + 5


def test_restatement_excludes_unchanged_orders_from_joins(spark, store):
    order_store.create_store(
        store, create_orders_df(spark, [order(n, 1, 1, f"c{n}") for n in range(200)])
    )
    changes = [
        {
            "change_id": 1,
            "op": "upsert",
            "changed_at": timestamp_at(1),
            **order(7, 2, 5, "c7"),
        }
    ]
    with joined_rows(merge) as join_row_counts:
        merge.merge_changes(store, from_records(spark, changes, CHANGE_SCHEMA))

    assert max(join_row_counts) == 1
    log_df = store.read(merge.RESTATEMENTS).select(
        "customer_id", "revenue_before", "revenue_after"
    )
    assert rows_of(log_df) == [("c7", 1, 5)]


def test_apply_delivery_supports_min_and_max_dates(spark, store):
    days = ["00010101", "15821010", "99991231"]
    staged = [
        {"row_id": 1, "customer_id": "a", "dt": day, "order_revenue": "1"}
        for day in days
    ]
    for name in ("first", "second"):
        order_store.apply_delivery(
            store, name, from_records(spark, staged, STAGED_SCHEMA)
        )
    assert read_revenues(store) == [
        ("a", week, 2) for week in ("00010101", "15821004", "99991227")
    ]


def test_merge_result_is_independent_of_batching(spark, odd_dir, store):
    changes_df = tables.order_changes(spark, odd_dir)
    order_store.create_store(store, tables.order_history(spark, odd_dir), buckets=2)
    merge.merge_changes(store, changes_df.filter("change_id >= 150"))
    merge.merge_changes(store, changes_df.filter("change_id < 200"))
    old_files = list_data_files(store, "orders")
    merge.merge_changes(store, changes_df)

    assert list_data_files(store, "orders") == old_files
    merged_df = store.read(ORDERS).drop("period_start")
    assert_matches_sql(merged_df, load_sql("jobs", "merge_order_changes"), odd_dir)
    assert rows_of(store.read(SUMMARY)) == rows_of(summarise(merged_df))


def test_merge_migrates_index_from_customer_ids_to_buckets(spark, store):
    history_df = create_orders_df(spark, [order(n, 1, 1, f"c{n}") for n in range(8)])
    order_store.create_store(store, history_df, with_summary=False, buckets=2)
    with store.transaction() as txn:
        null_columns = (
            "cast(NULL AS timestamp) AS changed_at",
            "cast(NULL AS bigint) AS change_id",
        )
        index_df = txn.read(ORDERS).selectExpr(
            "order_id", "customer_id", "period_start", *null_columns
        )
        txn.append(order_store.ORDER_INDEX, index_df)
    changes = [
        {"change_id": n, "op": "delete", "changed_at": timestamp_at(1), "order_id": n}
        for n in range(7)
    ]
    merge.merge_changes(store, from_records(spark, changes, CHANGE_SCHEMA))

    assert rows_of(store.read(ORDERS).select("order_id")) == [(7,)]
    assert "customer_id" not in store.read(order_store.ORDER_INDEX).columns


def test_stale_upsert_does_not_restore_deleted_order(spark, store):
    history_df = create_orders_df(
        spark, [order(1, 1, 1), order(2, 8, 1), order(3, 15, 1)]
    )
    order_store.create_store(store, history_df)
    changes = [
        {"change_id": 1, "op": "delete", "changed_at": timestamp_at(2), "order_id": 1},
        {
            "change_id": 2,
            "op": "upsert",
            "changed_at": timestamp_at(2),
            **order(2, 16, 4),
        },
    ]
    with stop_at_commit():
        merge.merge_changes(store, from_records(spark, changes, CHANGE_SCHEMA))
    merge.merge_changes(store, from_records(spark, changes, CHANGE_SCHEMA))
    stale_change = {
        "change_id": 3,
        "op": "upsert",
        "changed_at": timestamp_at(1),
        **order(1, 1, 7),
    }
    merge.merge_changes(store, from_records(spark, [stale_change], CHANGE_SCHEMA))

    assert read_revenues(store) == [("a", "20240115", 5)]
    assert store.snapshot().partitions(SUMMARY) == {"20240115"}
    log_df = store.read(merge.RESTATEMENTS)
    log_df = log_df.select(F.day("week_start"), "change_kind", "revenue_after", "merge")
    assert rows_of(log_df) == [
        (1, "removed", 0, 1),
        (8, "removed", 0, 1),
        (15, "changed", 5, 1),
    ]


def test_erasure_joins_only_dormant_account_rows(spark, store):
    history_df = create_orders_df(
        spark, [order(n, 20 if n else 1, 1, f"c{n}") for n in range(200)]
    )
    summary_df = summarise(
        history_df.union(create_orders_df(spark, [order(200, 1, 1, "summary only")]))
    )
    with joined_rows(erase) as join_row_counts:
        erase.erase_dormant_accounts(
            store, {"orders": history_df}, summary_df, [], date(2024, 1, 10)
        )

    assert join_row_counts == [1, 2]
    erased_df = store.read(Table("orders")).select("order_id", "customer_id")
    assert rows_of(erased_df) == [(n, f"c{n}" if n else None) for n in range(200)]
    assert read_revenues(store) == sorted(
        (f"c{n}", "20240115", 1) for n in range(1, 200)
    )


def test_incremental_ingest_stores_each_loaded_file_exactly_once(spark, odd_dir, store):
    deliveries_df = tables.order_files(spark, odd_dir)
    ingest.ingest_deliveries(store, deliveries_df.filter("file_id >= 30"))
    ingest.ingest_deliveries(
        store, deliveries_df.filter("file_id < 15 OR file_id >= 45")
    )
    with stop_at_commit():
        ingest.ingest_deliveries(store, deliveries_df)
    ingest.ingest_deliveries(store, deliveries_df)
    ingest.ingest_deliveries(store, deliveries_df)

    ledger_df = store.read(ingest.LEDGER).select(
        "file_id", "file_name", "status", "data_lines"
    )
    assert_matches_sql(ledger_df, load_sql("jobs", "ingest_files_once"), odd_dir)
    loaded_df = deliveries_df.join(
        ledger_df.filter("status = 'loaded'"), "file_id", "left_semi"
    )
    parsed_df = parse_file_contents(
        loaded_df.select("file_id", "content"), build_order_layout()
    )
    expected = split_rejected(cast_order_lines(parsed_df), "file_id")
    assert rows_of(store.read(ingest.FILE_ORDERS)) == rows_of(expected.orders)
    assert rows_of(store.read(ingest.REJECTED_LINES)) == rows_of(expected.rejected)


def test_duplicate_file_is_loaded_when_original_is_superseded(spark, store):
    def ingest_files(*files):
        records = [
            {
                "file_id": n,
                "file_name": name,
                "landed_at": timestamp_at(n),
                "content": f"order_id\n{text}",
            }
            for n, name, text in files
        ]
        ingest.ingest_deliveries(store, from_records(spark, records, FILE_SCHEMA))
        return rows_of(store.read(ingest.FILE_ORDERS).select("file_id", "order_id"))

    assert ingest_files((1, "a.csv", "old"), (2, "copy.csv", "old")) == [(1, "old")]
    assert ingest_files((3, "a.csv", "new")) == [(2, "old"), (3, "new")]


def test_validation_routes_each_row_to_either_accepted_or_quarantine(
    spark, odd_dir, store
):
    staged_df = tables.raw_orders(spark, odd_dir)
    validate.validate_export(store, staged_df.limit(5))
    validate.validate_export(store, staged_df)
    accepted_df = store.read(validate.ACCEPTED)
    quarantine_df = store.read(validate.QUARANTINE)

    assert rows_of(
        accepted_df.select("row_id").union(quarantine_df.select("row_id"))
    ) == rows_of(staged_df.select("row_id"))
    source_rows_df = staged_df.join(quarantine_df, "row_id", "left_semi")
    assert rows_of(quarantine_df.drop("faults")) == rows_of(source_rows_df)
    assert quarantine_df.filter(F.size("faults") == 0).isEmpty()
    assert accepted_df.filter("customer_id IS NULL OR period_start IS NULL").isEmpty()
    assert dict(accepted_df.dtypes)["order_revenue"] == "decimal(19,4)"
