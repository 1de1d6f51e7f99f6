"""Enforce a retention policy: erase dormant customers while preserving sales totals.

A store retains old versions, so erasing in place would leave the accounts on disk. The job writes
to a separate store instead, where no file ever contains an erased account, even after an
interrupted run. Once readers have migrated to it, the source stores can be decommissioned.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import normalize_customer_id
from tillroll.jobs.order_store import SUMMARY
from tillroll.operators.joins import lookup, split_by_bloom_filter
from tillroll.sources.store import Store, Table

# Order columns that contain personally identifiable information (PII).
PERSONAL_COLUMNS = ("customer_id", "address_id")


def _account() -> Column:
    return normalize_customer_id("customer_id").alias("_account")


def find_active_accounts(
    stores: Sequence[DataFrame], pending: Sequence[DataFrame], since: date
) -> DataFrame:
    """Return accounts with a stored order dated on or after `since`, or with any pending row."""
    recent_orders = [orders.filter(F.col("dt") >= since) for orders in stores]
    accounts = (df.select(_account()) for df in (*recent_orders, *pending))
    return reduce(DataFrame.union, accounts).dropna().distinct()


def _find_dormant_accounts(
    tables: Sequence[DataFrame], active_accounts: DataFrame
) -> DataFrame:
    accounts = reduce(DataFrame.union, (df.select(_account()) for df in tables))
    return accounts.dropna().distinct().join(active_accounts, "_account", "left_anti")


def _with_dormant_flag(rows: DataFrame, dormant_accounts: DataFrame) -> DataFrame:
    """Add a `_dormant` flag. Only rows that pass the Bloom filter are shuffled for the join."""
    candidates, non_candidates = split_by_bloom_filter(
        rows.select("*", _account()), dormant_accounts, ["_account"]
    )
    flagged = lookup(
        candidates, dormant_accounts.withColumn("_dormant", F.lit(True)), ["_account"]
    )
    combined = flagged.unionByName(non_candidates, allowMissingColumns=True)
    return combined.withColumn("_dormant", F.col("_dormant").isNotNull()).drop(
        "_account"
    )


def erase_dormant_accounts(
    target: Store,
    stores: Mapping[str, DataFrame],
    summary: DataFrame,
    pending: Sequence[DataFrame],
    since: date,
) -> None:
    """Write the order stores (by name) and summary to `target` atomically, erasing dormant accounts.

    An account is dormant unless `find_active_accounts` returns it; `pending` holds exports and
    changes that have not been stored yet. A dormant account's orders are retained with
    `PERSONAL_COLUMNS` set to null, and its summary rows are deleted. Everything else is unchanged,
    so the job is idempotent.
    """
    with target.transaction() as tables:
        active_accounts = find_active_accounts(list(stores.values()), pending, since)
        dormant_accounts = tables.scratch.keep(
            _find_dormant_accounts([*stores.values(), summary], active_accounts)
        )
        is_retained = ~F.col("_dormant")
        masked_columns = {
            name: F.when(is_retained, F.col(name)) for name in PERSONAL_COLUMNS
        }
        for name, orders in stores.items():
            masked_orders = _with_dormant_flag(orders, dormant_accounts).withColumns(
                masked_columns
            )
            tables.replace(Table(name), masked_orders.drop("_dormant"))
        tables.replace(
            SUMMARY,
            _with_dormant_flag(summary, dormant_accounts)
            .filter(is_retained)
            .drop("_dormant"),
        )
