"""Streaming source and sink: read a landing directory and commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.sources.filesystem import Folder
from tillroll.sources.store import BUCKETS_PROPERTY, Store, Transaction

MAX_BYTES_PER_BATCH = 256 * 1024**3
# Sized for about ten million orders a week.
STREAM_BUCKETS = 16

_LAST_BATCH_PROPERTY = "last_stream_batch"


def build_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Build a streaming reader that processes the files in a landing directory, oldest first.

    By default Spark would silently ignore files modified more than a week before the newest one,
    which can include restored or moved files.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch
    )


def start_store_sink(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], None],
    *,
    output_mode: str = "append",
    interval: str | None = None,
    buckets: int = 1,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch as one version of the store.

    With a trigger `interval` such as "5 minutes" it runs until stopped; otherwise it processes the
    available data and stops. The checkpoint is kept in the store, so a restart resumes from it.
    Spark replays interrupted batches, but the batch ID is committed with the tables, so a committed
    batch is never applied twice. A store belongs to one stream, whose first batch fixes the
    `buckets` setting for its tables.
    """
    checkpoint = Folder(store.spark, f"{store.path}/_stream")
    if _LAST_BATCH_PROPERTY in store.snapshot().properties and not checkpoint.exists(
        "metadata"
    ):
        # A new checkpoint would restart batch IDs at 0, so new batches would be skipped as replays.
        raise RuntimeError(
            f"{checkpoint.path} is lost; start the stream on a new store"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as tables:
            if batch_id > tables.properties.get(_LAST_BATCH_PROPERTY, -1):
                tables.properties.setdefault(BUCKETS_PROPERTY, buckets)
                apply_batch(tables, batch)
                tables.properties[_LAST_BATCH_PROPERTY] = batch_id
            else:
                # Spark's state store advances only when the batch is evaluated.
                batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint.path).start()
    )
