"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.odd_tables import ORDER_SCHEMA
from tillroll.operators.joins import lookup
from tillroll.sources.filesystem import Folder
from tillroll.sources.store import Store


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return from_records(spark, records, arrow_schema)


def from_records(
    spark: SparkSession, records: Iterable[dict], schema: pa.Schema
) -> DataFrame:
    """Create a DataFrame from dicts. Missing keys become null; decimal columns are coerced."""
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in record.items()
        }
        for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(typed_records, schema))


def create_orders_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a typed orders DataFrame with the full twenty-column schema."""
    return from_records(spark, records, ORDER_SCHEMA)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares floats last, so rounding errors do not decide row order."""
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(
        _to_tuples(frame.toArrow()), key=lambda row: [(v is not None, v) for v in row]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(frame: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for `query` over `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    actual = frame.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(_to_tuples(t), key=_sort_key) for t in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan, or the final AQE plan if an action has run on this DataFrame."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def joined_rows(module: ModuleType) -> Iterator[list[int]]:
    """Record the input row count of each `lookup` call; a large join shuffles these rows.

    The patch target must match the name under which `module` imports `lookup`.
    """
    row_counts = []

    def lookup_spy(df: DataFrame, *args: object) -> DataFrame:
        row_counts.append(df.count())
        return lookup(df, *args)

    with mock.patch.object(module, "lookup", lookup_spy):
        yield row_counts


def list_data_files(store: Store, table_name: str) -> set[str]:
    """Return a table's data files in the store's current snapshot."""
    snapshot = store.snapshot()
    (stored_table,) = (t for t in snapshot.tables() if t.name == table_name)
    return set(snapshot.read(stored_table).inputFiles())


@contextmanager
def stop_at_commit(*, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first commit and assert that the block raises."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if after:
            original_create_text(folder, name, text)
        raise RuntimeError("stopped at the commit")

    with mock.patch.object(Folder, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped at the commit"):
            yield
