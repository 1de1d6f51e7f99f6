"""Readers for the named Parquet tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# The last twelve weeks of the order history, used as the baseline for later exports and trials.
BASELINE_DATE_RANGE = (date(2024, 7, 25), date(2024, 10, 16))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed order history. No primary key is enforced, and all columns are nullable."""
    return read_table(spark, data_dir, "order_history")


def legacy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy orders table, which has only eleven of the order columns."""
    return read_table(spark, data_dir, "legacy_orders")


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export rows staged as strings, each with a unique `row_id` and its `received_at`."""
    return read_table(spark, data_dir, "raw_orders")


def order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files: `file_id`, `file_name`, `landed_at` and the full `content`."""
    return read_table(spark, data_dir, "order_files")


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC feed: `change_id`, `op`, `changed_at`, `received_at` and the changed order."""
    return read_table(spark, data_dir, "order_changes")


def discount_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the randomised discount trials: `offered` and totals per account and fortnight `dt`."""
    return read_table(spark, data_dir, "discount_trials")
