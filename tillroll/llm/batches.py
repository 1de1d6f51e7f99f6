"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillroll.functions.columns import find_field, quoted

# Arrays derived from a chunk take about 20x its size. A text over this limit gets its own chunk.
CHUNK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def as_text_column(column: str) -> Column:
    """Cast a column to a non-null, valid UTF-8 string aliased as `text`."""
    text = F.make_valid_utf8(F.col(quoted(column)).cast("string"))
    return F.coalesce(text, F.lit("")).alias("text")


def as_id_column(column: str, name: str = "doc_id") -> Column:
    """Cast an integer column to a bigint aliased as `name`."""
    return F.col(quoted(column)).cast("bigint").alias(name)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that have a total weight of at most `limit`, or a single element."""
    cumulative_weights = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that each has at most `max_bytes` in `column`, or a single row."""
    for batch in batches:
        for rows in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each has at most `CHUNK_BYTES` in `text`, or a single row."""
    return split_batches(batches, "text", CHUNK_BYTES)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply `func` to each chunk of a DataFrame that has a `text` column.

    `func` returns a mapping of column names to values and may produce any number of rows.
    """
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(chunk)) for chunk in chunk_batches(batches)
        ),
        schema,
    )


def group_starts(keys: pa.Array) -> np.ndarray:
    """Return `run_starts` for an Arrow array of any type. It must be non-empty with no nulls."""
    return np.flatnonzero(
        np.append(True, to_numpy_mask(pc.not_equal(keys[1:], keys[:-1])))
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by `key` so that rows with the same key stay in one batch."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = group_starts(batch[key])[-1]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid existing column names."""
    return name if find_field(df, name) is None else unique_column_name(df, f"_{name}")


def add_columns(
    df: DataFrame,
    text_column: str | None,
    make_transform: Callable[[], Callable[..., Sequence]],
    schema: str,
    also: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed from each row's text (empty if `text_column` is None).

    `make_transform` runs once per task. It returns a function that maps a chunk's texts and the
    columns listed in `also` to the new columns. The `also` columns are dropped from the output, and
    new columns replace input columns with the same name.
    """
    added_schema = DataType.fromDDL(schema)
    dropped_names = {name.lower() for name in (*added_schema.names, *also)}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_names
    ]
    aliases = [f"c{i}" for i in range(len(df.columns))]
    extra_aliases = [aliases[df.columns.index(name)] for name in also]
    text = F.lit("") if text_column is None else as_text_column(text_column)
    source_df = df.select("*", text).toDF(*aliases, "text")
    source_df = source_df.select(
        *(aliases[i] for i in passthrough_indices), *extra_aliases, "text"
    )
    passthrough_fields = [
        StructField(field.name, field.dataType)
        for field in source_df.schema[: len(passthrough_indices)]
    ]
    output_schema = StructType(passthrough_fields + added_schema.fields)
    output_names = output_schema.names

    def append_columns(batches: Batches) -> Batches:
        transform = make_transform()
        for chunk in split_batches(batches, "text", chunk_bytes):
            new_columns = transform(
                chunk["text"], *(chunk[name] for name in extra_aliases)
            )
            yield pa.record_batch(
                [*chunk.columns[: len(passthrough_indices)], *new_columns],
                names=output_names,
            )

    return source_df.mapInArrow(append_columns, output_schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows in which all keys are equal."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of consecutive segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    """Convert an Arrow boolean array with no nulls to a NumPy mask."""
    return mask.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose rows are the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's elements and their row indices, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), lengths)
