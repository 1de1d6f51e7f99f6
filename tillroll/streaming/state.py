"""Expose per-key state from Spark's state store to each micro-batch.

The state is a regular streaming aggregation, so hot keys are partially aggregated before the
shuffle, and a batch accesses the state of its own keys only. These streams must run in update mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.measures import row_count


def with_key_state(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Union a stream with one state row per key in the batch, aggregated over all batches.

    State rows hold the key and a `state` struct, which is null on data rows. Keys that contain a
    null have no state.
    """
    keyed_df = df.dropna(subset=list(keys))
    states = keyed_df.groupBy(*keys).agg(F.struct(*aggregates).alias("state"))
    return df.unionByName(states, allowMissingColumns=True)


def with_row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare a stream for `deduplicate_across_batches`. The state is one row count per key."""
    return with_key_state(df, keys, row_count().alias("rows"))


def deduplicate_across_batches(
    batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row, sorted by `order_by`, for each key not seen in an earlier batch.

    A key is new if its row count in this batch equals its cumulative count. Keys without state
    (null or behind a watermark) are also returned, with `counted` false. `dropDuplicates` would
    keep an arbitrary row, shuffle all duplicates to one task, and drop rows behind the watermark.
    """
    columns = [name for name in batch.columns if name != "state"]
    value_columns = [
        as_column(name) for name in columns if name not in (*keys, *order_by)
    ]
    is_data_row = F.col("state").isNull()
    aggregated_df = batch.groupBy(*keys).agg(
        F.min(F.when(is_data_row, F.struct(*order_by, *value_columns))).alias("_first"),
        F.count_if(is_data_row).alias("_here"),
        F.max("state.rows").alias("_ever"),
    )
    has_state = F.col("_ever").isNotNull()
    new_keys_df = aggregated_df.filter(~has_state | (F.col("_ever") == F.col("_here")))
    flattened_df = new_keys_df.select(*keys, "_first.*", has_state.alias("counted"))
    return flattened_df.select(*map(as_column, columns), "counted")
