"""End-to-end streaming pipeline that updates the weekly summary as order files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.jobs.csv_summary import (
    REJECTED_LINES,
    SUMMARY_LAYOUT,
    parse_and_materialize,
)
from tillroll.jobs.order_store import add_orders
from tillroll.sources.csv_files import FileLines, scan_text
from tillroll.sources.store import Store, Transaction
from tillroll.streaming.sink import (
    MAX_BYTES_PER_BATCH,
    build_file_stream_reader,
    start_store_sink,
)


def _process_file_batch(tables: Transaction, text: DataFrame) -> None:
    raw_fields = FileLines.of(text, tables.scratch.keep).cells(SUMMARY_LAYOUT)
    orders, rejected_lines = parse_and_materialize(tables.scratch, raw_fields)
    tables.append(REJECTED_LINES, rejected_lines)
    add_orders(tables, orders)


def watch_order_files(
    store: Store,
    path: str,
    *,
    interval: str | None = None,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> StreamingQuery:
    """Watch a directory and upsert the customer-weeks affected by each new CSV file.

    Each file is read once, using its own header, so it must appear atomically and under a new name.
    Late data is never dropped. Lines with a malformed `dt` go to `REJECTED_LINES`. Read the
    result with `order_store.read_summary`.
    """
    text = scan_text(build_file_stream_reader(store.spark, bytes_per_batch), path)
    return start_store_sink(text, store, _process_file_batch, interval=interval)
