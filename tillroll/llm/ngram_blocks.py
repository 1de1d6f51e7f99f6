"""Tokenised texts staged as numbered blocks, which any task can read from shared storage.

Each block sends n-gram hashes to the shards of a table. Responses are grouped by block id and
matched to their n-grams by position, so texts are never shuffled and responses carry no keys.
"""

import uuid
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.array_files import resolve_uri, new_file, open_file
from tillroll.llm.batches import (
    Batches,
    chunk_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillroll.llm.hash_tables import sort_hashes
from tillroll.llm.words import Words, combine_hashes, hash_strings
from tillroll.sources.scratch import Scratch

# Words never contain whitespace, so these strings are safe to use as the start and end tokens.
_BOUNDARY_HASHES = hash_strings(pa.array(["\t", "\n"]))
_START, _END = range(2)
_SKETCH_BUCKETS = 256
_SKETCHES_TYPE = pa.list_(pa.list_(pa.float64()))
_MANIFEST_SCHEMA = "block long, sketches array<array<double>>"
_BLOCKS_PER_TASK = 8
# Combining hashes takes several passes over the keys, so batches are sized to fit the CPU cache.
_HASH_BATCH_SIZE = 1 << 14


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_indices, sorted_keys = sort_hashes(keys)
    is_new_key = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.zeros(len(keys), np.int64)
    ranks[sort_indices[1:]] = np.cumsum(is_new_key)
    return sorted_keys[np.append(True, is_new_key)], ranks


@dataclass(frozen=True)
class Block:
    """A batch of tokenised texts, each wrapped in start and end tokens.

    Text `t` begins at `first[t]`. `tokens` are indices into `vocabulary`, which holds the hashes of
    the boundary tokens and the words.
    """

    doc_ids: pa.Array
    vocabulary: np.ndarray
    tokens: np.ndarray
    first: np.ndarray
    _keys: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> "Block":
        """Tokenise a record batch with `doc_id` and `text` columns."""
        words = Words.of(pc.ascii_lower(chunk["text"]))
        distinct_words, word_indices = words.vocabulary()
        offsets = lengths_to_offsets(words.counts + len(_BOUNDARY_HASHES))
        tokens = np.full(offsets[-1], -1, np.int32)
        tokens[offsets[:-1]], tokens[offsets[1:] - 1] = _START, _END
        tokens[tokens < 0] = word_indices + len(_BOUNDARY_HASHES)
        return cls(
            chunk["doc_id"],
            np.append(_BOUNDARY_HASHES, hash_strings(distinct_words)),
            tokens,
            offsets,
        )

    def write(self, address: str, block_id: int) -> None:
        """Write the block, splitting its tokens into byte planes for better compression."""
        columns = {
            "doc_ids": self.doc_ids,
            "vocabulary": self.vocabulary,
            "planes": self.tokens.view(np.uint8).reshape(-1, 4).T.ravel(),
            "first": self.first,
        }
        batch = pa.record_batch(
            {
                name: to_list_array(values, [0, len(values)])
                for name, values in columns.items()
            }
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with new_file(address, f"{block_id}.arrow") as file:
            with pa.ipc.new_file(file, batch.schema, options=options) as writer:
                writer.write_batch(batch)

    @classmethod
    def fetch(cls, address: str, block_id: int) -> "Block":
        """Read a block stored by `write`."""
        options = pa.ipc.IpcReadOptions(use_threads=False)
        with open_file(address, f"{block_id}.arrow") as file:
            batch = pa.ipc.open_file(file, options=options).get_batch(0)
        doc_ids, vocabulary, planes, offsets = (
            column.flatten() for column in batch.columns
        )
        tokens = (
            np.column_stack(planes.to_numpy().reshape(4, -1)).view(np.int32).ravel()
        )
        return cls(doc_ids, vocabulary.to_numpy(), tokens, offsets.to_numpy())

    def places(self) -> np.ndarray:
        """Return each token's position within its text, with the start token at 0."""
        return concat_ranges(np.zeros(len(self.doc_ids), np.int64), np.diff(self.first))

    def _extended(self, prefix_keys: np.ndarray) -> np.ndarray:
        keys = np.empty_like(prefix_keys)
        unigram_keys = self.keys(1)
        for start in range(0, len(keys) - 1, _HASH_BATCH_SIZE):
            batch_slice = slice(start, start + _HASH_BATCH_SIZE)
            keys[1:][batch_slice] = combine_hashes(
                prefix_keys[:-1][batch_slice], unigram_keys[1:][batch_slice]
            )
        keys[self.first[:-1]] = _BOUNDARY_HASHES[_START]
        return keys

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, left-padded with start tokens."""
        if not self._keys:
            self._keys[1] = self.vocabulary.take(self.tokens)
        if order not in self._keys:
            self._keys[order] = self._extended(self.keys(order - 1))
        return self._keys[order]

    def distinct(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys of an order, and each position's index into them."""
        if order > 1:
            return _dense_rank(self.keys(order))
        keys, ranks = _dense_rank(self.vocabulary)
        return keys, ranks.take(self.tokens)

    def occurring(self, order: int) -> np.ndarray:
        """Return every key of an order, possibly with duplicates."""
        return self.keys(order) if order > 1 else self.vocabulary


def _build_minhash_sketch(keys: np.ndarray) -> np.ndarray:
    """Return the minimum hash in each bucket, normalised to [0, 1]."""
    min_hashes = np.full(_SKETCH_BUCKETS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, keys.view(np.int64) & (_SKETCH_BUCKETS - 1), keys)
    return min_hashes / 2.0**64


def _write_blocks(batches: Batches, address: str, sketched_orders: int) -> Batches:
    # Each task attempt generates new block ids, and Spark keeps the output of only one attempt.
    for block_id, chunk in enumerate(chunk_batches(batches), uuid.uuid4().int % 2**62):
        block = Block.of(chunk)
        block.write(address, block_id)
        sketches = [
            _build_minhash_sketch(block.occurring(order + 1))
            for order in range(sketched_orders)
        ]
        yield pa.record_batch(
            {"block": [block_id], "sketches": pa.array([sketches], _SKETCHES_TYPE)}
        )


@dataclass(frozen=True)
class Blocks:
    """A directory of about `count` staged blocks, and a manifest with their ids in `block`."""

    address: str
    listing: DataFrame
    count: int

    @classmethod
    def stage(
        cls, texts_df: DataFrame, scratch: Scratch, sketched_orders: int = 0
    ) -> "Blocks":
        """Write each chunk of `doc_id` and `text` rows as a block, kept until `scratch` closes."""
        address = resolve_uri(texts_df.sparkSession, scratch.new_folder())
        write_partition = partial(
            _write_blocks, address=address, sketched_orders=sketched_orders
        )
        manifest_df = scratch.keep(
            texts_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        return cls(address, manifest_df, manifest_df.count())

    @property
    def cores(self) -> int:
        """The number of tasks that can run concurrently."""
        return self.listing.sparkSession.sparkContext.defaultParallelism

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by block.

        Repartitions explicitly because Spark sizes tasks by their rows, while the work scales with
        the number of blocks.
        """
        num_partitions = max(self.count // _BLOCKS_PER_TASK, self.cores)
        return df.repartition(num_partitions, "block").groupBy("block")

    def divided(self, num_subsets: int) -> list["Blocks"]:
        """Split the blocks into at most `num_subsets` subsets, each large enough to use all cores."""
        num_subsets = max(1, min(num_subsets, self.count // self.cores))
        manifest_dfs = (
            self.listing.filter(F.col("block") % num_subsets == index)
            for index in range(num_subsets)
        )
        return [
            Blocks(self.address, manifest_df, self.count // num_subsets)
            for manifest_df in manifest_dfs
        ]

    def loads(self) -> dict[int, "Load"]:
        """Estimate each sketched order's load to about 10%. Small counts can be 256 too high."""
        sketches_df = self.listing.select(
            F.posexplode("sketches").alias("level", "sketch")
        )
        block_cardinality = _SKETCH_BUCKETS**2 / F.aggregate(
            "sketch", F.lit(0.0), lambda acc, x: acc + x
        )
        buckets_df = (
            sketches_df.withColumn("own", block_cardinality)
            .select("level", "own", F.posexplode("sketch").alias("cell", "least"))
            .groupBy("level", "cell")
            .agg(F.min("least").alias("least"), F.sum("own").alias("sent"))
        )
        estimates_df = buckets_df.groupBy("level").agg(
            _SKETCH_BUCKETS / F.avg("least"), F.max("sent")
        )
        return {
            level + 1: Load(distinct, sent)
            for level, distinct, sent in estimates_df.collect()
        }


@dataclass(frozen=True)
class Load:
    """An order's `distinct` n-gram count, and the total keys `sent` after per-block deduplication."""

    distinct: float = 1
    sent: float = 1

    def shards(self, max_ngrams: int, max_requests: int) -> int:
        """Return the shard count that caps each shard at about `max_ngrams` and `max_requests`.

        Both limits matter: a growing corpus adds few new words, but every block resends old ones.
        """
        shards_for_requests = min(self.sent / max_requests, self.distinct)
        return ceil(max(self.distinct / max_ngrams, shards_for_requests))
