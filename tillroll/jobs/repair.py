"""Write a cleaned copy of an order store, with an audit log of every changed value.

Spellings that differ only in case, surrounding spaces or Unicode form split one customer or shop
into several, and orders without a date are excluded from summaries. The job standardizes these
spellings and fills nulls that can be derived from other values. It does not resolve conflicting
values, and it is idempotent.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.dates import parse_display_date
from tillroll.operators.joins import lookup
from tillroll.operators.modes import group_mode
from tillroll.schema import MONEY
from tillroll.sources.scratch import CheckpointFn
from tillroll.sources.store import Store, Table

REPAIRED = Table("repaired_orders")
REPAIR_LOG = Table("repair_log")

STANDARDIZED_COLUMNS = (
    "customer_id",
    "order_type",
    "order_city",
    "order_shop",
    "order_source",
    "payment_source",
)
_REPAIRABLE_COLUMNS = (
    *STANDARDIZED_COLUMNS,
    "order_revenue",
    "order_cost",
    "order_profit",
    "dt",
)


def build_spelling_map(orders: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Map each variant `spelling` in a `column_name` to its canonical form, `usual`.

    The canonical form is the most frequent equivalent spelling, with ties broken by the greatest
    value. Spark cannot normalize Unicode, so a Python UDF runs on the distinct spellings only.
    """

    @F.arrow_udf("string")
    def normalize_text(texts: pa.Array) -> pa.Array:
        lowercased = (text.strip(" ").lower() for text in texts.to_pylist())
        return pa.array(
            (unicodedata.normalize("NFC", text) for text in lowercased), pa.string()
        )

    unpivoted = orders.unpivot(
        [], list(STANDARDIZED_COLUMNS), "column_name", "spelling"
    )
    counts = (
        unpivoted.filter(F.trim("spelling") != "").groupBy(unpivoted.columns).count()
    )
    normalized = checkpoint(counts.withColumn("folded", normalize_text("spelling")))
    join_keys = ["column_name", "folded"]
    most_frequent = F.max(F.struct("count", "spelling"))["spelling"].alias("usual")
    canonical = normalized.groupBy(join_keys).agg(
        most_frequent, F.count("spelling").alias("spellings")
    )
    variants = lookup(normalized, canonical.filter("spellings > 1"), join_keys, "inner")
    return checkpoint(
        variants.filter("spelling != usual").select("column_name", "spelling", "usual")
    )


def _standardize_spellings(orders: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    spelling_map = build_spelling_map(orders, checkpoint)
    for name in STANDARDIZED_COLUMNS:
        # Checkpoint each column's mapping separately so Spark knows if it is small enough to broadcast.
        column_map = spelling_map.filter(F.col("column_name") == name)
        column_map = checkpoint(
            column_map.select(
                F.col("spelling").alias(name), F.col("usual").alias("_usual")
            )
        )
        standardized = F.when(F.trim(name) != "", F.coalesce("_usual", name))
        orders = (
            lookup(orders, column_map, [name])
            .withColumn(name, standardized)
            .drop("_usual")
        )
    return orders


def _fill_missing_values(orders: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    shop_cities = orders.select("order_shop", "order_city").dropna()
    city_lookup = checkpoint(
        group_mode(shop_cities, ["order_shop"], "order_city", "_city")
    )
    revenue = F.col("order_revenue")
    cost = F.col("order_cost")
    profit = F.col("order_profit")
    derived_values = {
        "order_city": F.col("_city"),
        "order_revenue": (cost + profit).try_cast(MONEY),
        "order_cost": (revenue - profit).try_cast(MONEY),
        "order_profit": (revenue - cost).try_cast(MONEY),
        "dt": parse_display_date("order_date"),
    }
    filled_columns = {
        name: F.coalesce(name, value) for name, value in derived_values.items()
    }
    return (
        lookup(orders, city_lookup, ["order_shop"])
        .withColumns(filled_columns)
        .drop("_city")
    )


def _change_log_entry(name: str) -> Column:
    old, new = F.col("_before")[name], F.col(name)
    values = old.cast("string").alias("old_value"), new.cast("string").alias(
        "new_value"
    )
    return F.when(
        ~old.eqNullSafe(new), F.struct(F.lit(name).alias("column_name"), *values)
    )


def repair_orders(store: Store, orders: DataFrame) -> None:
    """Write all orders, cleaned, to `REPAIRED`, and log each changed value to `REPAIR_LOG`.

    Values in `STANDARDIZED_COLUMNS` are replaced with their canonical spelling, or with null if
    they contain only spaces. Nulls are then filled: the city from the shop's most frequent city,
    one of revenue, cost and profit from the other two unless that overflows, and `dt` from
    `order_date`. Duplicate rows are retained and counted. Both tables are overwritten atomically.
    """
    with store.transaction() as tables:
        checkpoint = tables.scratch.keep
        columns = list(map(as_column, orders.columns))
        with_originals = orders.withColumn("_before", F.struct(*_REPAIRABLE_COLUMNS))
        changes = F.array_compact(
            F.array(*map(_change_log_entry, _REPAIRABLE_COLUMNS))
        ).alias("_changes")
        repaired = checkpoint(
            _fill_missing_values(
                _standardize_spellings(with_originals, checkpoint), checkpoint
            ).select(*columns, changes)
        )
        tables.replace(REPAIRED, repaired.drop("_changes"))
        tables.replace(REPAIR_LOG, repaired.select("order_id", F.inline("_changes")))
