"""Deduplicate a stream of orders, with no limit on how late a duplicate may arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.exports import ARRIVAL_ORDER_COLUMNS
from tillroll.sources.store import Store, Table, Transaction
from tillroll.streaming.sink import start_store_sink
from tillroll.streaming.state import deduplicate_across_batches, with_row_counts

DEDUPLICATED_ORDERS = Table("first_rows")


def _append_new_orders(tables: Transaction, batch: DataFrame) -> None:
    keyed_df = batch.withColumn(
        "_own_group", F.when(F.col("order_id").isNull(), F.col("row_id"))
    )
    new_orders = deduplicate_across_batches(
        keyed_df, ["order_id", "_own_group"], ARRIVAL_ORDER_COLUMNS
    )
    tables.append(DEDUPLICATED_ORDERS, new_orders.drop("_own_group", "counted"))


def pass_first_rows(
    store: Store, staged: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Append the first staged row of each order to `DEDUPLICATED_ORDERS`, unchanged.

    Rows with a null `order_id` are all kept. Within a batch, the first row is the earliest by
    `received_at`, with `row_id` as the tiebreaker.
    """
    stream_with_counts = with_row_counts(staged, ["order_id"])
    return start_store_sink(
        stream_with_counts,
        store,
        _append_new_orders,
        output_mode="update",
        interval=interval,
    )
