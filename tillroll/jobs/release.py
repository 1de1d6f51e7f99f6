"""Publish weekly sales for external partners, with a minimum group size for k-anonymity.

Orders in a group with too few accounts are rolled up with other unreleased orders at a coarser
level. Every order is either in exactly one released group or withheld, so suppressed values cannot
be recovered by differencing the released ones.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import normalize_customer_id
from tillroll.functions.dates import week_start
from tillroll.functions.measures import sum_money, coalesce_zero
from tillroll.operators.joins import lookup
from tillroll.sources.store import Store, Table

RELEASE = Table("release")
# Internal use only: one row with the order count and revenue excluded from all released groups.
WITHHELD = Table("withheld")

BREAKDOWN_COLUMNS = ("order_city", "order_shop", "order_source")
MIN_ACCOUNTS = 5


def _total_aggregates() -> list[Column]:
    return [
        coalesce_zero(F.sum("orders")).alias("orders"),
        sum_money("revenue").alias("revenue"),
    ]


def release_sales(
    store: Store,
    orders: DataFrame,
    breakdown_columns: Sequence[str] = BREAKDOWN_COLUMNS,
    min_accounts: int = MIN_ACCOUNTS,
) -> None:
    """Write groups with at least `min_accounts` accounts to `RELEASE`, and the rest to `WITHHELD`.

    `level` 1 groups by week and all `breakdown_columns`. Each subsequent level drops the last
    grouping column and includes only orders not yet released. Orders without a date are withheld,
    orders without a customer stay in their group, and duplicates are counted. Both tables are
    overwritten atomically, and only if their totals reconcile with the input.
    """
    keys = ["week_start", *breakdown_columns]
    account_count = F.countDistinct("account").alias("accounts")
    sales = orders.select(
        week_start("dt").alias("week_start"),
        *breakdown_columns,
        normalize_customer_id("customer_id").alias("account"),
        F.lit(1).alias("orders"),
        F.col("order_revenue").alias("revenue"),
    )
    with store.transaction() as tables:
        checkpoint, remaining, levels = (
            tables.scratch.keep,
            sales.filter("week_start IS NOT NULL"),
            [],
        )
        for num_dropped in range(len(keys)):
            group_keys = keys[: len(keys) - num_dropped]
            groups = remaining.groupBy(group_keys).agg(
                account_count, *_total_aggregates()
            )
            eligible_groups = checkpoint(
                groups.filter(F.col("accounts") >= min_accounts)
            )
            levels.append(
                eligible_groups.select(F.lit(num_dropped + 1).alias("level"), "*")
            )
            remaining = checkpoint(
                lookup(
                    remaining,
                    eligible_groups.select(group_keys),
                    group_keys,
                    "left_anti",
                )
            )

        released = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels
        )
        tables.replace(RELEASE, released)
        tables.replace(
            WITHHELD,
            remaining.union(sales.filter("week_start IS NULL")).agg(
                *_total_aggregates()
            ),
        )
        written = (
            tables.read(RELEASE)
            .select("orders", "revenue")
            .union(tables.read(WITHHELD))
        )
        expected, actual = (
            df.agg(*_total_aggregates()).first() for df in (sales, written)
        )
        if actual != expected:
            raise ValueError(
                f"released and withheld sales come to {actual}, not {expected}"
            )
