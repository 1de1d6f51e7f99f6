"""Maintain customer sketches per city and week, for distinct counts without rescanning orders."""

from pyspark.sql import DataFrame

from tillroll.plans.estimates import build_customer_sketches
from tillroll.sources.store import Store, Table

DIGESTS = Table("customer_digests")


def write_digests(store: Store, orders: DataFrame) -> DataFrame:
    """Upsert the customer sketches for the weeks in `orders` and return all stored sketches.

    `orders` must contain complete weeks, because existing sketches for those weeks are overwritten.
    """
    with store.transaction() as txn:
        sketches_df = build_customer_sketches(orders)
        if txn.has(DIGESTS):
            sketches_df = txn.scratch.keep(sketches_df)
        txn.upsert(DIGESTS, sketches_df, sketches_df.select("week_start").distinct())
    return txn.read(DIGESTS)
