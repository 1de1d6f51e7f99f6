"""Ingest delivered files idempotently, deduplicating resent, copied and replaced files.

A delivery has a unique `file_id`, a `file_name`, a `landed_at` and the file's `content`.
Deliveries are ordered by `landed_at` and then `file_id`. The ledger assigns each a status:

- 'superseded' if a later delivery has the same name,
- otherwise 'duplicate' if an earlier, non-superseded delivery has the same content,
- otherwise 'loaded'. The store contains the orders from exactly these files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.schema import ORDER_COLUMNS
from tillroll.sources.csv_files import parse_file_contents, count_data_lines
from tillroll.sources.orders import build_order_layout, split_rejected, cast_order_lines
from tillroll.sources.store import (
    Store,
    Table,
    Transaction,
    collect_distinct_partitions,
)

LEDGER = Table("ledger")
FILE_ORDERS = Table("file_orders", "period_start")
REJECTED_LINES = Table("rejected_lines")

# Files with more lines than this are parsed across multiple tasks.
_LINES_PER_TASK = 100_000


def _build_ledger_entries(deliveries: DataFrame) -> DataFrame:
    """Build ledger entries with a SHA-256 digest, so comparing files never shuffles their content."""
    return deliveries.select(
        "file_id",
        "file_name",
        "landed_at",
        F.sha2("content", 256).alias("digest"),
        count_data_lines("content").cast("bigint").alias("data_lines"),
    )


def _with_status(entries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("landed_at", "file_id", "digest")).alias("latest")
    latest_files = entries.groupBy("file_name").agg(latest).select("latest.*")
    first_id = F.min(F.struct("landed_at", "file_id"))["file_id"].alias("first_id")
    status = F.when(F.col("file_id") == F.col("first_id"), "loaded").otherwise(
        "duplicate"
    )
    statuses = lookup(
        latest_files, latest_files.groupBy("digest").agg(first_id), ["digest"]
    ).select("file_id", status.alias("status"))
    return entries.join(statuses, "file_id", "left").fillna("superseded", "status")


def _find_file_successors(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Return `file_id` and `successor` for each digest whose loaded file differs between ledgers."""
    old_files, new_files = (
        ledger.filter(F.col("status") == "loaded").select(
            "digest", F.col("file_id").alias(name)
        )
        for ledger, name in ((old_ledger, "file_id"), (new_ledger, "successor"))
    )
    joined = old_files.join(new_files, "digest", "full")
    return joined.filter(~F.col("file_id").eqNullSafe(F.col("successor"))).drop(
        "digest"
    )


def _reassign_or_delete_rows(
    tables: Transaction, table: Table, retired_files: DataFrame
) -> None:
    """Reassign each retired file's rows to its newly loaded duplicate, or delete them if it has none."""
    affected_rows = lookup(tables.read(table), retired_files, ["file_id"], "inner")
    partition_column = table.partition_column
    partitions = (
        collect_distinct_partitions(affected_rows, partition_column)
        if partition_column
        else None
    )
    to_reassign = lookup(
        tables.read(table, partitions), retired_files.dropna(), ["file_id"], "inner"
    )
    reassigned = to_reassign.withColumn("file_id", F.col("successor")).drop("successor")
    tables.upsert(table, reassigned, retired_files.select("file_id"), partitions)


def _update_ledger(tables: Transaction, entries: DataFrame) -> DataFrame | None:
    """Add new entries and retire the files they replace.

    Returns the file ids to load, or None if the ledger already contains every entry.
    """
    if not tables.has(LEDGER):
        tables.append(LEDGER, _with_status(entries))
        return tables.read(LEDGER).filter(F.col("status") == "loaded").select("file_id")

    existing_entries = tables.read(LEDGER)
    new_entries = entries.join(existing_entries, "file_id", "left_anti")
    if new_entries.isEmpty():
        return None
    tables.replace(
        LEDGER, _with_status(existing_entries.drop("status").unionByName(new_entries))
    )
    successors = tables.scratch.keep(
        _find_file_successors(existing_entries, tables.read(LEDGER))
    )
    retired_files = successors.filter(F.col("file_id").isNotNull())
    if not retired_files.isEmpty():
        _reassign_or_delete_rows(tables, FILE_ORDERS, retired_files)
        _reassign_or_delete_rows(tables, REJECTED_LINES, retired_files)
    return successors.filter(F.col("file_id").isNull()).select(
        F.col("successor").alias("file_id")
    )


def ingest_deliveries(
    store: Store, deliveries: DataFrame, extra_columns: Sequence[str] = ()
) -> None:
    """Record new deliveries in the ledger, load their orders and delete superseded orders.

    Deliveries may arrive in any order across any number of runs; those already in the ledger are
    skipped. Identical content is parsed only once. Lines with a malformed `dt` are written to
    `REJECTED_LINES`.
    """
    with store.transaction() as tables:
        entries = tables.scratch.keep(_build_ledger_entries(deliveries))
        ids_to_load = _update_ledger(tables, entries)
        if ids_to_load is None:
            return
        parsed_lines = parse_file_contents(
            deliveries.select("file_id", "content").join(
                ids_to_load, "file_id", "left_semi"
            ),
            build_order_layout([*ORDER_COLUMNS, *extra_columns]),
            spread=not entries.filter(F.col("data_lines") > _LINES_PER_TASK).isEmpty(),
        )
        orders, rejected = split_rejected(
            tables.scratch.keep(cast_order_lines(parsed_lines)), "file_id"
        )
        tables.append(FILE_ORDERS, orders)
        tables.append(REJECTED_LINES, rejected)
