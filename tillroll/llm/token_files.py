"""Tokenise documents into packed matrices that a trainer can memory-map.

Documents are hash-partitioned into groups of roughly equal size, each packed independently. The
output therefore depends only on the rows, not on their partitioning or the cluster. Each shard
consists of three NumPy files:

- `<shard>.input_ids.npy`: one sequence per row, padded with the end id.
- `<shard>.position_ids.npz`: each token's position, reset to 0 at every segment (compressed).
- `<shard>.cu_seqlens.npy`: cumulative segment lengths over the flattened matrix, as expected by
  attention kernels for packed input. A row's padding is a separate segment.

The Parquet table `index` lists the valid shards and the documents in each row.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.array_files import resolve_uri, new_file, write_arrays
from tillroll.llm.batches import (
    Batches,
    chunk_batches,
    as_id_column,
    to_list_array,
    lengths_to_offsets,
    as_text_column,
    rebatch_by_key,
)
from tillroll.llm.best_fit import best_fit_decreasing
from tillroll.llm.tokenizer import Tokenizer
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import Scratch

# Minimum weight of a text (bytes) or piece (tokens), so that size limits also bound row counts.
_MIN_ROW_WEIGHT = 64

_INDEX_SCHEMA = """shard string, row long, n_tokens long,
    doc_ids array<long>, pieces array<long>, cu_seqlens array<long>"""

# (document id, piece index within the document, token ids)
Piece = tuple[int | None, int, np.ndarray]


def _partition_into_groups(
    texts: DataFrame, group_bytes: int, scratch: Scratch
) -> DataFrame:
    """Partition and sort rows by `group`, salting duplicates to spread them across groups."""
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    weight = F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_WEIGHT))).alias(
        "bytes"
    )
    sizes = scratch.keep(keyed.groupBy("key").agg(weight, F.count("key").alias("rows")))
    n_groups = ceil((sizes.agg(F.sum("bytes")).first()[0] or 1) / group_bytes)
    duplicate_keys = scratch.keep(sizes.filter("rows > 1").select("key"))

    duplicates = (
        lookup(keyed, duplicate_keys, ["key"], "left_semi")
        .groupBy(keyed.columns)
        .count()
    )
    salt = F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    unique = lookup(keyed, duplicate_keys, ["key"], "left_anti").withColumn(
        "copy", F.lit(1)
    )
    group = (
        F.pmod(F.xxhash64("key", "copy"), F.lit(n_groups)).cast("int").alias("group")
    )
    assigned = unique.union(duplicates.select(*keyed.columns, salt)).select(
        group, "doc_id", "text"
    )
    return assigned.repartitionById(n_groups, "group").sortWithinPartitions(
        assigned.columns
    )


def _iter_shards(
    rows: pa.RecordBatch, encode: Callable, seq_len: int, shard_tokens: int
) -> Iterator[list]:
    """Split documents into pieces of at most `seq_len` tokens, in shards of about `shard_tokens`."""
    pieces, n_tokens = [], 0
    for chunk in chunk_batches([rows]):
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encode(chunk["text"])
        ):
            for piece_index, start in enumerate(range(0, len(token_ids), seq_len)):
                pieces.append((doc_id, piece_index, token_ids[start : start + seq_len]))
                n_tokens += max(len(pieces[-1][2]), _MIN_ROW_WEIGHT)
                if n_tokens >= shard_tokens:
                    yield pieces
                    pieces, n_tokens = [], 0
    if pieces:
        yield pieces


def _write_shard(
    pieces: list[Piece], address: str, shard: str, seq_len: int, end_id: int
) -> pa.RecordBatch:
    pieces.sort(key=lambda piece: -len(piece[2]))
    lengths = np.array([len(token_ids) for _, _, token_ids in pieces])
    rows, offsets = best_fit_decreasing(lengths, seq_len)
    row_lengths = np.bincount(rows, lengths).astype(np.int64)

    positions = np.arange(seq_len, dtype=np.min_scalar_type(seq_len - 1))
    input_ids = np.full((len(row_lengths), seq_len), end_id, pieces[0][2].dtype)
    position_ids = np.empty(input_ids.shape, positions.dtype)
    for row, offset, (_, _, token_ids) in zip(rows.tolist(), offsets.tolist(), pieces):
        input_ids[row, offset : offset + len(token_ids)] = token_ids
        position_ids[row, offset : offset + len(token_ids)] = positions[
            : len(token_ids)
        ]
    for row in np.flatnonzero(row_lengths < seq_len):
        position_ids[row, row_lengths[row] :] = positions[: seq_len - row_lengths[row]]
    cu_seqlens = np.append(np.flatnonzero(position_ids == 0), input_ids.size).astype(
        np.int32
    )
    write_arrays(address, shard, input_ids=input_ids, cu_seqlens=cu_seqlens)
    with new_file(address, f"{shard}.position_ids.npz") as file:
        np.savez_compressed(file, position_ids=position_ids)

    order = np.lexsort((offsets, rows))
    row_offsets = lengths_to_offsets(np.bincount(rows))
    row_cu_seqlens = np.insert((offsets + lengths)[order], row_offsets[:-1], 0)
    return pa.record_batch(
        {
            "shard": pa.repeat(shard, len(row_lengths)),
            "row": np.arange(len(row_lengths)),
            "n_tokens": row_lengths,
            "doc_ids": to_list_array(
                pa.array([pieces[i][0] for i in order], pa.int64()), row_offsets
            ),
            "pieces": to_list_array(
                pa.array([pieces[i][1] for i in order], pa.int64()), row_offsets
            ),
            "cu_seqlens": to_list_array(
                row_cu_seqlens, row_offsets + np.arange(len(row_offsets))
            ),
        }
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 23,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all texts as packed token ids to a new folder on shared storage and return its index.

    The index has one row per sequence: its `shard` and `row`, `n_tokens` excluding padding, and its
    segments' `doc_ids`, zero-based `pieces` and `cu_seqlens` starting at 0. A document is encoded
    as its tokens plus the end id and is split only if it exceeds the sequence length; concatenating
    its pieces in order reconstructs it. A null or empty text is encoded as just the end id.
    Duplicate rows and rows with a null id are written like any other, and other columns are
    ignored. Equal-length pieces are packed in order of id and text. Empty input produces an empty
    index. A long text is tokenised in full, using about 20x its size in memory.

    Each group holds about `shard_tokens` bytes of text. A shard holds at most `shard_tokens` tokens
    plus one piece, so a group with more tokens is written as multiple shards.
    """
    if sequence_length < 1 or not 0 < shard_tokens < 2**29:
        raise ValueError(
            "sequence_length must be positive, and shard_tokens below 2^29"
        )
    spark = docs.sparkSession
    address = resolve_uri(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        encode = tokenizer.encoder()
        end_id = tokenizer.end_id
        for rows in rebatch_by_key(batches, "group"):
            for part, pieces in enumerate(
                _iter_shards(rows, encode, sequence_length, shard_tokens)
            ):
                shard = f"shard-{rows['group'][0]}-{part}"
                yield _write_shard(pieces, address, shard, sequence_length, end_id)

    with Scratch(spark) as scratch:
        partitioned = _partition_into_groups(
            docs.select(as_id_column(id_column), as_text_column(text_column)),
            shard_tokens,
            scratch,
        )
        index = partitioned.mapInArrow(write_partition, _INDEX_SCHEMA)
        index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")
