"""Apply the change feed to an order store, and restate its summary if it has one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import sum_money
from tillroll.jobs.order_store import (
    ORDER_INDEX,
    ORDERS,
    SUMMARY,
    to_store_schema,
    build_index_entries,
    refresh_summary,
    find_affected_cells,
    upgrade_index,
)
from tillroll.operators.joins import lookup, split_by_bloom_filter
from tillroll.plans.changes import (
    SEQUENCE_COLUMNS,
    is_delete,
    latest_change,
    get_latest_changes,
)
from tillroll.plans.summary import KEYS
from tillroll.sources.store import Snapshot, Store, Table, Transaction

# Audit log of the customer-weeks changed by each merge. The `merge` sequence number starts at 1.
RESTATEMENTS = Table("restatements")

_MERGE_COUNT_KEY = "merges"


def _filter_by_order_ids(rows: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return the rows matching `order_ids`, using a Bloom filter to minimize the shuffle."""
    candidates, _ = split_by_bloom_filter(rows, order_ids, ["order_id"])
    return lookup(candidates, order_ids, ["order_id"], "left_semi")


def _lookup_index_entries(tables: Transaction, changes: DataFrame) -> DataFrame:
    """Return the index entries for the changed orders, reading only their buckets."""
    upgrade_index(tables)
    if not tables.has(ORDER_INDEX):
        tables.append(ORDER_INDEX, build_index_entries(tables, tables.read(ORDERS)))
    order_ids = changes.select("order_id")
    bucket_entries = tables.read(ORDER_INDEX, tables.cells(ORDER_INDEX, order_ids))
    return tables.scratch.keep(_filter_by_order_ids(bucket_entries, order_ids))


def _filter_unapplied_changes(
    latest_changes: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Return changes newer than any already applied to the same order, including deletes."""
    applied_changes = index_entries.filter(F.col("change_id").isNotNull())
    last_applied = applied_changes.groupBy("order_id").agg(
        latest_change().alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (
        F.struct(*SEQUENCE_COLUMNS) > F.col("_applied")
    )
    return (
        latest_changes.join(last_applied, "order_id", "left")
        .filter(is_newer)
        .drop("_applied")
    )


def compare_customer_weeks(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return customer-weeks whose order count, revenue or profit differs between two order sets.

    `change_kind` indicates whether the customer-week was 'added', 'removed' or 'changed'.
    """
    combined = before.withColumn("side", F.lit("before")).unionByName(
        after.withColumn("side", F.lit("after"))
    )
    aggregators = {
        "orders": F.count_if,
        "revenue": lambda condition: sum_money(
            F.when(condition, F.col("order_revenue"))
        ),
        "profit": lambda condition: sum_money(F.when(condition, F.col("order_profit"))),
    }
    measures = {
        f"{name}_{side}": agg_fn(F.col("side") == side)
        for name, agg_fn in aggregators.items()
        for side in ("before", "after")
    }
    comparison = combined.groupBy(*KEYS).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    has_changed = F.array_contains(
        F.array(
            *(F.col(f"{name}_before") != F.col(f"{name}_after") for name in aggregators)
        ),
        True,
    )
    change_kind = (
        F.when(F.col("orders_before") == 0, "added")
        .when(F.col("orders_after") == 0, "removed")
        .otherwise("changed")
    )
    return comparison.filter(has_changed).select(
        "customer_id",
        parse_date("period_start").alias("week_start"),
        change_kind.alias("change_kind"),
        *measures,
    )


def _record_restatements(
    tables: Transaction, before: Snapshot, affected_orders: DataFrame
) -> None:
    affected_keys, cells = find_affected_cells(tables, affected_orders)
    refresh_summary(tables, affected_keys, cells)
    # Bloom filter false positives are identical in both snapshots, so the comparison drops them.
    old_orders, new_orders = (
        split_by_bloom_filter(
            snapshot.read(ORDERS, cells).dropna(subset=KEYS), affected_keys, KEYS
        )[0]
        for snapshot in (before, tables)
    )
    merge_number = F.lit(tables.properties[_MERGE_COUNT_KEY])
    tables.append(
        RESTATEMENTS,
        compare_customer_weeks(old_orders, new_orders).withColumn(
            "merge", merge_number
        ),
    )


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Upsert and delete orders by `order_id`, rewriting only the affected partition buckets.

    The latest change to an order replaces all of its stored rows. Replayed and stale changes have
    no effect, so the feed can be applied in any batches and in any order. The first merge scans the
    store to build the index; later merges read only the index buckets and partition buckets of the
    changed orders.

    If the store has a summary, the same commit recomputes every affected customer-week and logs
    the changed measures in `RESTATEMENTS`.
    """
    before = store.snapshot()
    with store.transaction() as tables:
        order_id = F.col("order_id").cast(tables.schema(ORDERS)["order_id"].dataType)
        latest_changes = tables.scratch.keep(
            get_latest_changes(changes).withColumn("order_id", order_id)
        )
        index_entries = _lookup_index_entries(tables, latest_changes)
        new_changes = tables.scratch.keep(
            _filter_unapplied_changes(latest_changes, index_entries)
        )
        if _MERGE_COUNT_KEY in tables.properties and new_changes.isEmpty():
            return
        tables.properties[_MERGE_COUNT_KEY] = (
            tables.properties.get(_MERGE_COUNT_KEY, 0) + 1
        )

        order_ids = new_changes.select("order_id")
        locations = lookup(
            index_entries.filter(F.col("change_id").isNull()),
            order_ids,
            ["order_id"],
            "left_semi",
        )
        cells = locations.select("period_start", "order_bucket").distinct().collect()
        stored_orders = before.read(ORDERS, set(map(tuple, cells)))
        old_keys = tables.scratch.keep(
            _filter_by_order_ids(stored_orders, order_ids).select(*KEYS).distinct()
        )
        upserts = to_store_schema(tables, new_changes.filter(~is_delete()))
        tables.upsert(ORDERS, upserts, order_ids, tables.cells(ORDERS, old_keys))

        applied_changes = new_changes.select(
            "order_id", "changed_at", F.col("change_id").cast("bigint")
        )
        new_entries = build_index_entries(tables, upserts).unionByName(
            applied_changes, allowMissingColumns=True
        )
        tables.append(ORDER_INDEX, new_entries)
        if tables.has(SUMMARY):
            _record_restatements(
                tables, before, old_keys.unionByName(upserts.select(*KEYS))
            )
