"""Read CSV files whose headers may differ from file to file.

Spark's CSV reader uses one header for a whole directory and maps fields by position, so a file with
a different column order would silently load incorrectly. This module pairs each line with its own
file's header and maps fields by name. Files of all sizes use the same code path: they are read
once, as splittable text, into a DataFrame of numbered lines that stays in the JVM.

Lines end in LF or CRLF, and multiline fields are not supported. Empty lines are skipped and extra
fields are dropped. Empty fields and missing trailing fields are null.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillroll.functions.columns import ColumnOrName, as_column, quoted
from tillroll.sources.scratch import CheckpointFn, materialise

MAX_COLUMNS = 1000

# Lineage columns added by the readers.
SOURCE_FILE = "source_file"
SOURCE_HEADER = "source_header"
SOURCE_LINE = "source_line"

# Match a comma and the following field. Quoted fields escape quotes with a backslash (as Spark
# writes them) or by doubling; any other field ends at the next comma.
_BACKSLASH_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DOUBLE_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = (
    rf",((?:{_BACKSLASH_QUOTED_PATTERN}|{_DOUBLE_QUOTED_PATTERN})(?=,|\z)|[^,]*+)"
)
# Sentinel index for a column that is missing from the header and defaults to 0.
_ZERO_FILL_INDEX = -2

# Keys that identify a file split: the part of a file read by one task.
_FILE_SPLIT_KEYS = [SOURCE_FILE, "_split_start"]

Paths = str | list[str]


@dataclass(frozen=True)
class CsvLayout:
    """Columns to read. Those missing from a header are null, or 0 if listed in `zero_if_absent`."""

    columns: Sequence[str]
    zero_if_absent: Collection[str] = ()


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quoted commas and stripping enclosing quotes."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.regexp_replace(inner, r'["\\]"', '"')
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _strip_line_ending(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def extract_header(content: ColumnOrName) -> Column:
    """Return the first line of a file, without its byte order mark or line ending."""
    return F.regexp_replace(
        F.substring_index(as_column(content), "\n", 1), r"^\ufeff|\r\z", ""
    )


def parse_header_names(header: ColumnOrName) -> Column:
    """Parse a header into lowercase column names. An empty header gives an empty array."""
    header = as_column(header)
    empty_array = F.array().cast("array<string>")
    return F.when(header != "", split_csv_fields(F.lower(header))).otherwise(
        empty_array
    )


def _split_data_lines(content: ColumnOrName) -> Column:
    return F.slice(F.split(as_column(content), "\n"), 2, 2**31 - 2)


def count_data_lines(content: ColumnOrName) -> Column:
    """Count the non-empty lines after a file's header."""
    return F.size(F.array_remove(F.array_remove(_split_data_lines(content), ""), "\r"))


def _materialise_array(values: Column) -> Column:
    """Wrap an array expression in a generator so that Spark evaluates it only once.

    Spark would inline an ordinary column into every filter and lambda that references it.
    """
    return F.explode(F.array(values))


def _with_field_positions(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add `_positions`, the index of each requested column in the file's header."""
    requested_names = F.lit([name.lower() for name in layout.columns]).cast(
        "array<string>"
    )
    zero_fill_names = F.lit([name.lower() for name in layout.zero_if_absent]).cast(
        "array<string>"
    )

    def find_position(name: Column) -> Column:
        index = F.array_position("_names", name).cast("int") - 1
        return F.when(
            (index < 0) & F.array_contains(zero_fill_names, name), _ZERO_FILL_INDEX
        ).otherwise(index)

    with_names = files.withColumn(
        "_names", _materialise_array(parse_header_names(SOURCE_HEADER))
    )
    return with_names.withColumn(
        "_positions", F.transform(requested_names, find_position)
    ).drop("_names")


def _map_fields_to_columns(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    def get_field(position: Column) -> Column:
        text = F.get("_cells", position)
        return F.when(position == _ZERO_FILL_INDEX, "0").when(text != "", text)

    line = F.col(SOURCE_LINE)
    parsed_lines = (
        lines.filter(~line.isin("", "\r"))
        .withColumn(SOURCE_LINE, _strip_line_ending(line))
        .withColumn("_cells", _materialise_array(split_csv_fields(line)))
        .withColumn("_bound", _materialise_array(F.transform("_positions", get_field)))
        .drop("_cells", "_positions")
    )
    columns = (
        f"_bound[{n}] AS {quoted(name)}" for n, name in enumerate(layout.columns)
    )
    return parsed_lines.selectExpr("* EXCEPT (_bound)", *columns)


def parse_file_contents(
    files: DataFrame, layout: CsvLayout, *, spread: bool = False
) -> DataFrame:
    """Parse whole files in `content` into one row of string columns per data line.

    Each row keeps its file's other columns and gains `SOURCE_HEADER` and `SOURCE_LINE`. With
    `spread`, lines are rebalanced before parsing, which is worth the shuffle for very large files.
    """
    with_header = _with_field_positions(
        files.withColumn(SOURCE_HEADER, extract_header("content")), layout
    )
    lines = with_header.withColumn(SOURCE_LINE, F.explode(_split_data_lines("content")))
    lines = lines.drop("content")
    return _map_fields_to_columns(lines.hint("rebalance") if spread else lines, layout)


def scan_text(reader: DataFrameReader | DataStreamReader, path: Paths) -> DataFrame:
    """Read lines from text files, batch or streaming, with the schema `FileLines.of` expects."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.col("value").alias(SOURCE_LINE),
    )


@dataclass(frozen=True)
class FileLines:
    """Lines with row ids, plus the file's header and header row id for each file split."""

    lines: DataFrame
    splits: DataFrame

    @classmethod
    def of(
        cls, raw_lines: DataFrame, checkpoint: CheckpointFn = materialise
    ) -> "FileLines":
        """Build from `scan_text` output, checkpointing because the row ids are nondeterministic."""
        lines = checkpoint(
            raw_lines.withColumn("_number", F.monotonically_increasing_id())
        )
        header_candidate = F.when(
            F.col("_split_start") == 0, F.struct("_number", SOURCE_LINE)
        )
        first_line = F.min(F.min(header_candidate)).over(
            Window.partitionBy(SOURCE_FILE)
        )
        splits = lines.groupBy(*_FILE_SPLIT_KEYS).agg(first_line.alias("_first"))
        header = extract_header(F.col("_first")[SOURCE_LINE]).alias(SOURCE_HEADER)
        header_row_id = F.col("_first._number").alias("_header_number")
        return cls(
            lines, checkpoint(splits.select(*_FILE_SPLIT_KEYS, header, header_row_id))
        )

    @classmethod
    def read(
        cls, spark: SparkSession, path: Paths, checkpoint: CheckpointFn = materialise
    ) -> "FileLines":
        """Read a file, directory or glob."""
        return cls.of(scan_text(spark.read, path), checkpoint)

    def columns(self, limit: int = MAX_COLUMNS) -> list[str]:
        """Return the sorted, distinct names across all headers. Raise if there are over `limit`."""
        names = self.splits.select(
            F.explode(parse_header_names(SOURCE_HEADER)).alias("name")
        ).distinct()
        column_names = sorted(
            row.name for row in names.filter("name != ''").limit(limit + 1).collect()
        )
        if len(column_names) > limit:
            raise ValueError(
                f"the headers hold more than {limit} names; list the columns to read"
            )
        return column_names

    def cells(self, layout: CsvLayout) -> DataFrame:
        """Parse each data line into string columns, keeping its source file, header and raw line.

        Spark broadcasts the header table if it is small enough. Otherwise, including the split in
        the join key prevents large files from causing skew.
        """
        with_header = _with_field_positions(self.splits, layout).join(
            self.lines, _FILE_SPLIT_KEYS
        )
        data_lines = with_header.filter(F.col("_number") != F.col("_header_number"))
        return _map_fields_to_columns(
            data_lines.drop("_split_start", "_number", "_header_number"), layout
        )


def read_csv(
    spark: SparkSession, path: Paths, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files as `source_file` plus raw string columns (default: union of all headers)."""
    file_lines = FileLines.read(spark, path)
    layout = CsvLayout(file_lines.columns() if columns is None else columns)
    return file_lines.cells(layout).drop(SOURCE_HEADER, SOURCE_LINE)
