"""A directory of Parquet tables with atomic multi-table commits.

Spark's built-in overwrite is not atomic, cannot empty a partition, and covers one table at a time.
That is not enough for a job that must process each delivery exactly once. Instead, every write goes
to a new folder, and a small manifest per version lists the folders that make up each table:

    <store>/<table>/write=<id>/<partition column>=<value>/bucket_number=<n>/*.parquet
    <store>/versions/0000000007.json

Until the manifest exists, readers see the previous version and a rerun starts from it. Nothing is
ever overwritten or deleted; `Store.unused_folders` lists what a retention job may remove. A store
supports one writer at a time.
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.columns import quoted
from tillroll.operators.joins import lookup, split_by_bloom_filter
from tillroll.sources.filesystem import Folder
from tillroll.sources.scratch import Scratch, new_scratch_path, session_setting

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BUCKET_COLUMN = "bucket_number"
# Store property that sets the number of buckets per partition for new tables.
BUCKETS_PROPERTY = "buckets"

# With one open file per partition bucket, a task can skip sorting its rows and avoid spilling.
_MAX_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
# Each upsert adds a file to a bucket. Above this average, the upsert also compacts the buckets.
_MAX_FILES_PER_BUCKET = 4

# Identifies one bucket of a partition as (partition value, bucket number).
PartitionBucket = tuple[str | None, int]
Partitions = Collection[str | None | PartitionBucket]


@dataclass(frozen=True)
class Table:
    """A table's name and its string partition column, such as a week formatted as yyyyMMdd.

    Partitions are hash-bucketed by `bucket_column`. The bucket count is `bucket_factor` times the
    store's `BUCKETS_PROPERTY` value when the table is first written.
    """

    name: str
    partition_column: str | None = None
    bucket_column: str | None = None
    bucket_factor: int = 1


def _version_file_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _parse_partition_bucket(folder: str) -> PartitionBucket:
    partition_spec = dict(segment.split("=", 1) for segment in folder.split("/")[1:])
    bucket = int(partition_spec.pop(_BUCKET_COLUMN, 0))
    value = unquote("".join(partition_spec.values()))
    return None if value in ("", _NULL_PARTITION) else value, bucket


def _matches_partitions(folder: str, partitions: Partitions) -> bool:
    partition_bucket = _parse_partition_bucket(folder)
    return partition_bucket in partitions or partition_bucket[0] in partitions


def _leaves(store: Folder, table: str, write_dir: str, depth: int) -> list[str]:
    """List the folders `depth` levels below a write directory."""
    folders = [write_dir]
    for _ in range(depth):
        folders = [
            f"{f}/{name}" for f in folders for name in store.names(f"{table}/{f}")
        ]
    return folders


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def collect_distinct_partitions(df: DataFrame, column: str) -> set[str | None]:
    """Collect the distinct partition values. These are weeks or months, so the result is small."""
    return {row[0] for row in df.select(column).distinct().collect()}


class Snapshot:
    """A read-only view of a store at one version. Its DataFrames stay valid after later commits."""

    def __init__(self, spark: SparkSession, folder: Folder, contents: dict):
        self.spark = spark
        self._folder = folder
        self._tables = contents["tables"]
        # Small JSON values that are committed with the tables, such as the last applied batch ID.
        self.properties = contents["properties"]

    def tables(self) -> list[Table]:
        """List all tables that have been written."""
        return [
            Table(name, metadata["partition_column"], metadata.get("bucket_column"))
            for name, metadata in self._tables.items()
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables

    def schema(self, table: Table) -> StructType:
        """Return the table's schema. Raises LookupError if the table does not exist."""
        if not self.has(table):
            raise LookupError(f"{self._folder.path} has no table {table.name}")
        return StructType.fromJson(self._tables[table.name]["schema"])

    def _folders(self, table: Table, partitions: Partitions | None = None) -> list[str]:
        folders = self._tables[table.name]["folders"] if self.has(table) else []
        return [
            folder
            for folder in folders
            if partitions is None or _matches_partitions(folder, partitions)
        ]

    def partitions(self, table: Table) -> set[str | None]:
        """Return the values of the table's non-empty partitions."""
        return {_parse_partition_bucket(folder)[0] for folder in self._folders(table)}

    def bucket(self, table: Table) -> Column:
        """Return the expression that computes a row's bucket number in an existing table."""
        metadata = self._tables[table.name]
        if metadata.get(BUCKETS_PROPERTY, 1) == 1:
            return F.lit(0)
        return F.pmod(
            F.xxhash64(quoted(metadata["bucket_column"])),
            F.lit(metadata[BUCKETS_PROPERTY]),
        )

    def cells(self, table: Table, rows: DataFrame) -> set[PartitionBucket]:
        """Collect an existing table's partition buckets for `rows`: at most weeks times buckets."""
        if not self.has(table):
            return set()
        partition = (
            F.col(table.partition_column) if table.partition_column else F.lit(None)
        )
        return set(
            map(tuple, rows.select(partition, self.bucket(table)).distinct().collect())
        )

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or buckets without listing others."""
        return self._read_folders(table, self._folders(table, partitions))

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        schema = self.schema(table)
        base_path = f"{self._folder.path}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*map(quoted, schema.names))


class Transaction(Snapshot):
    """Pending changes to a store. Reads its own writes, which others see only after the commit."""

    def __init__(
        self, spark: SparkSession, folder: Folder, contents: dict, scratch: Scratch
    ):
        super().__init__(spark, folder, contents)
        # Holds intermediate tables, which are removed when the transaction ends.
        self.scratch = scratch
        self._new_folders: set[str] = set()

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows that this transaction wrote to the table."""
        written_folders = [
            folder for folder in self._folders(table) if folder in self._new_folders
        ]
        return self._read_folders(table, written_folders)

    def _levels(self, table: Table) -> dict[str, Column]:
        """Map an existing table's `partitionBy` columns to the expressions that compute them."""
        column = table.partition_column
        partition_exprs = {column: F.col(column)} if column else {}
        if self._tables[table.name].get(BUCKETS_PROPERTY, 1) > 1:
            partition_exprs[_BUCKET_COLUMN] = self.bucket(table)
        return partition_exprs

    def _gather(self, table: Table, rows: DataFrame) -> DataFrame:
        """Rebalance rows so small buckets get one file each and large ones are split across tasks.

        Sorting by the bucket column improves compression, both in files and in later shuffles.
        """
        partition_exprs = self._levels(table)
        if not partition_exprs:
            return rows
        sort_columns = (
            [*partition_exprs, quoted(table.bucket_column)]
            if table.bucket_column
            else partition_exprs
        )
        return (
            rows.withColumns(partition_exprs)
            .hint("rebalance", *partition_exprs)
            .sortWithinPartitions(*sort_columns)
        )

    def append(self, table: Table, rows: DataFrame, *, gathered: bool = False) -> None:
        """Append rows, creating the table if needed. Later appends must match its schema.

        Set `gathered` to skip the shuffle when each task already holds only a few partition buckets.
        """
        schema = rows.schema.toNullable()
        definition = {
            "schema": schema.jsonValue(),
            "partition_column": table.partition_column,
        }
        if table.bucket_column:
            num_buckets = self.properties.get(BUCKETS_PROPERTY, 1) * table.bucket_factor
            definition |= {
                "bucket_column": table.bucket_column,
                BUCKETS_PROPERTY: num_buckets,
            }
        metadata = self._tables.setdefault(table.name, {**definition, "folders": []})
        if metadata["partition_column"] != table.partition_column:
            raise ValueError(
                f"{table.name} is stored divided by {metadata['partition_column']}"
            )
        if _get_column_types(self.schema(table)) != _get_column_types(schema):
            raise ValueError(
                f"{table.name} has other columns than {schema.simpleString()}"
            )

        write_dir = f"write=w{uuid.uuid4().hex}"
        output_path = f"{self._folder.path}/{table.name}/{write_dir}"
        partition_exprs = self._levels(table)
        output_df = (
            rows.withColumns(partition_exprs) if gathered else self._gather(table, rows)
        )
        max_open_files = _MAX_OPEN_FILES if gathered else 0
        with session_setting(
            rows.sparkSession, _MAX_OPEN_FILES_CONF, str(max_open_files)
        ):
            output_df.write.partitionBy(*partition_exprs).parquet(
                output_path, compression="zstd"
            )
        folders = _leaves(self._folder, table.name, write_dir, len(partition_exprs))
        metadata["folders"].extend(folders)
        self._new_folders.update(folders)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Partitions | None = None,
        *,
        gathered: bool = False,
    ) -> None:
        """Truncate the given partitions, or drop the whole table, and then append `rows`."""
        if partitions is None:
            self._tables.pop(table.name, None)
        elif self.has(table):
            self._tables[table.name]["folders"] = [
                folder
                for folder in self._folders(table)
                if not _matches_partitions(folder, partitions)
            ]
        self.append(table, rows, gathered=gathered)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame,
        partitions: Partitions | None = None,
    ) -> None:
        """Delete existing rows that match a row of `keys` on all its columns, then insert `rows`.

        Only `partitions` are scanned and rewritten; files in other partitions are unchanged.
        Rows that `split_by_bloom_filter` rules out are copied to new files without a shuffle.
        """
        if not self.has(table):
            self.replace(table, rows, partitions)
            return
        existing_df = self.read(table, partitions)
        candidates_df, unmatched_df = split_by_bloom_filter(
            existing_df, keys, keys.columns
        )
        merged_df = lookup(candidates_df, keys, keys.columns, "left_anti").unionByName(
            rows
        )
        folders = self._folders(table, partitions)
        within_file_limit = len(
            existing_df.inputFiles()
        ) <= _MAX_FILES_PER_BUCKET * len(set(map(_parse_partition_bucket, folders)))
        if partitions is not None and within_file_limit:
            rewritten_df = unmatched_df.unionByName(
                self._gather(table, merged_df).drop(_BUCKET_COLUMN)
            )
            self.replace(table, rewritten_df, partitions, gathered=True)
        else:
            rewritten_df = unmatched_df.unionByName(merged_df)
            output_df = (
                rewritten_df
                if within_file_limit or self._levels(table)
                else rewritten_df.hint("rebalance")
            )
            self.replace(table, output_df, partitions)

    def compact(self, table: Table, max_writes: int = 16) -> None:
        """Compact partition buckets that are fragmented across more than `max_writes` folders."""
        write_counts = Counter(map(_parse_partition_bucket, self._folders(table)))
        fragmented_buckets = {
            bucket for bucket, count in write_counts.items() if count > max_writes
        }
        if fragmented_buckets:
            df = self.read(table, fragmented_buckets)
            output_df = df if table.partition_column else df.hint("rebalance")
            self.replace(table, output_df, fragmented_buckets)


class Store:
    """A versioned table store at a path, created by its first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._version = 0

    def _latest(self) -> tuple[int, dict]:
        # Streams create many versions, so list them only once and then probe for newer ones.
        version = self._version
        if not version and (file_names := self._folder.names("versions")):
            version = int(file_names[-1].removesuffix(".json"))
        while self._folder.exists(_version_file_path(version + 1)):
            version += 1
        self._version = version
        if not version:
            return 0, {"tables": {}, "properties": {}}
        return version, json.loads(self._folder.read_text(_version_file_path(version)))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, for consistent reads across tables."""
        return Snapshot(self.spark, self._folder, self._latest()[1])

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits as one version if the block exits without an error.

        Raises FileExistsError if another writer has committed concurrently.
        """
        version, base_manifest = self._latest()
        new_manifest = copy.deepcopy(base_manifest)
        with Scratch(self.spark) as scratch:
            yield Transaction(self.spark, self._folder, new_manifest, scratch)
        if new_manifest != base_manifest:
            self._folder.create_text(
                _version_file_path(version + 1), json.dumps(new_manifest)
            )

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest version: replaced, or orphaned by a failed run.

        They are safe to delete once no writer is running and no reader holds an older version.
        """
        unused = []
        for name, metadata in self._latest()[1]["tables"].items():
            active_folders = set(metadata["folders"])
            active_write_dirs = {folder.partition("/")[0] for folder in active_folders}
            for write_dir in self._folder.names(name):
                if write_dir not in active_write_dirs:
                    unused.append(f"{name}/{write_dir}")
                elif write_dir not in active_folders:
                    leaf_folders = _leaves(
                        self._folder,
                        name,
                        write_dir,
                        next(iter(active_folders)).count("/"),
                    )
                    unused.extend(
                        f"{name}/{leaf}"
                        for leaf in leaf_folders
                        if leaf not in active_folders
                    )
        return [f"{self.path}/{folder}" for folder in unused]


def create_temp_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the shared scratch folder, for runs that need no permanent path."""
    return Store(spark, new_scratch_path(spark, purpose))
