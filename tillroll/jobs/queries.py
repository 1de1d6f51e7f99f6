"""Named queries that run a job on the tables in a data directory and read back its output.

Each run creates a new store in the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import (
    digests,
    erase,
    gate,
    ingest,
    journal,
    merge,
    order_store,
    publish,
    release,
    repair,
    validate,
)
from tillroll.plans import estimates, summary
from tillroll.sources import tables
from tillroll.sources.scratch import Scratch
from tillroll.sources.store import Table, create_temp_store


def publish_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    backfill: tuple[date, date] = (date(2024, 1, 1), date(2024, 3, 25)),
) -> DataFrame:
    """Publish the weekly summary, backfill a range of weeks, and return per-week totals."""
    orders = tables.order_history(spark, data_dir)
    store = create_temp_store(spark, "published")
    publish.publish_summary(store, orders)
    publish.backfill_summary(store, orders, *backfill)
    return publish.summarize_stored_weeks(store)


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the order store and return the resulting orders."""
    store = create_temp_store(spark, "merged")
    order_store.create_store(
        store, tables.order_history(spark, data_dir), with_summary=False
    )
    merge.merge_changes(store, tables.order_changes(spark, data_dir))
    return store.read(order_store.ORDERS).drop("period_start")


def summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate a stored summary from the change feed and return the changed customer-weeks."""
    store = create_temp_store(spark, "restated")
    orders = tables.order_history(spark, data_dir).select(*summary.INPUT_COLUMNS)
    order_store.create_store(store, orders)
    changes = tables.order_changes(spark, data_dir)
    merge.merge_changes(
        store, changes.select("change_id", "op", "changed_at", *orders.columns)
    )
    return store.read(merge.RESTATEMENTS).drop("merge")


def ingest_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and load the delivered files, and return the ledger."""
    store = create_temp_store(spark, "ingested")
    ingest.ingest_deliveries(store, tables.order_files(spark, data_dir), ["order_note"])
    return store.read(ingest.LEDGER).select(
        "file_id", "file_name", "status", "data_lines"
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged export into accepted and quarantined rows, and report its invalid values."""
    store = create_temp_store(spark, "validated")
    validate.validate_export(store, tables.raw_orders(spark, data_dir))
    return validate.build_error_report(store)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and four-week active customers per city from stored digests."""
    store = create_temp_store(spark, "digests")
    stored_digests = digests.write_digests(store, tables.order_history(spark, data_dir))
    return estimates.estimate_active_customers(stored_digests)


def export_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold back weekly exports that drift from the stored baseline, and return the drift report."""
    store = create_temp_store(spark, "gated")
    in_baseline_range = F.col("dt").between(*tables.BASELINE_DATE_RANGE)
    baseline = tables.order_history(spark, data_dir).filter(in_baseline_range)
    gate.gate_deliveries(store, tables.raw_orders(spark, data_dir), baseline)
    return store.read(gate.DRIFT_REPORT)


def erase_dormant_customers(
    spark: SparkSession, data_dir: str, since: date = date(2023, 10, 17)
) -> DataFrame:
    """Return both order stores after erasing accounts with no activity on or after `since`."""
    table_names = ("legacy_orders", "order_history")
    stores = {name: tables.read_table(spark, data_dir, name) for name in table_names}
    pending = [
        tables.raw_orders(spark, data_dir),
        tables.order_changes(spark, data_dir),
    ]
    target = create_temp_store(spark, "erased")
    with Scratch(spark) as scratch:
        stored_summary = scratch.keep(
            summary.summarise_bucketed(stores["order_history"])
        )
        erase.erase_dormant_accounts(target, stores, stored_summary, pending, since)
    output_columns = ("order_id", "customer_id", "address_id", "dt", "order_revenue")
    legacy, history = (
        target.read(Table(name)).select(F.lit(name).alias("store"), *output_columns)
        for name in table_names
    )
    return legacy.unionByName(history)


def repair_order_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders with spellings standardized and derivable nulls filled."""
    store = create_temp_store(spark, "repaired")
    repair.repair_orders(store, tables.order_history(spark, data_dir))
    return store.read(repair.REPAIRED)


def weekly_close_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each week of the change feed and return the posted journal entries."""
    store = create_temp_store(spark, "books")
    opening_orders = tables.order_history(spark, data_dir)
    changes = tables.order_changes(spark, data_dir)
    journal.close_weeks(store, opening_orders, changes)
    return journal.read_journal(store)


def release_partner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales for partners, aggregated into groups of at least five accounts."""
    store = create_temp_store(spark, "release")
    release.release_sales(store, tables.order_history(spark, data_dir))
    return store.read(release.RELEASE)
