"""Build the n-gram count tables of a Kneser-Ney model, from the highest order down.

Each block pre-aggregates its n-grams before shuffling them to their shards, so frequent n-grams do
not cause skew. A shard stores its sums and sends each n-gram's total back to one representative
occurrence (a witness). That occurrence is adjacent in its text to both the n-gram's context and its
suffix, so its block can count both for the next lower order, once per distinct n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.llm.batches import (
    Batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    split_batches,
)
from tillroll.llm.hash_tables import (
    COUNTS_SCHEMA,
    KEYS_PER_BATCH,
    HashTable,
    find_runs,
    sort_hashes,
    pack_counts,
    unpack_counts,
    unpack_keys,
)
from tillroll.llm.ngram_blocks import Block, Blocks
from tillroll.llm.words import to_binary_array, to_byte_buffer
from tillroll.sources.scratch import Scratch

# Column indices of a count table. COUNT is the n-gram's own count, the only column the highest
# order needs. The next four describe the n-gram as a context: the total count of its continuations,
# and how many of those counts are 1, 2 and 3 or more. Only unigrams have OCCURRENCES.
COUNT, TOTAL, ONCE, TWICE, OFTEN, OCCURRENCES = range(6)

_RECORD_SCHEMA = f"shard int, block long, keys binary, {COUNTS_SCHEMA}"
_REPRESENTATIVE_SCHEMA = f"shard int, block long, {COUNTS_SCHEMA}, tally array<long>"
_SHARDS_PER_TASK = 4


def get_table_width(order: int, max_order: int) -> int:
    """Return the number of columns in the count table for an n-gram order."""
    return 1 + (OCCURRENCES if order == 1 else OFTEN if order < max_order else COUNT)


@dataclass(frozen=True)
class _Sums:
    """Keys and their counts, each with a source block and its index in that block's record."""

    keys: np.ndarray
    counts: np.ndarray
    blocks: np.ndarray
    places: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, width: int) -> "_Sums":
        keys, offsets = unpack_keys(batch)
        row_indices = offsets_to_row_indices(offsets)
        key_indices = np.arange(len(keys)) - offsets[row_indices]
        return cls(
            keys,
            unpack_counts(batch, width),
            batch["block"].to_numpy()[row_indices],
            key_indices,
        )

    @classmethod
    def merge(cls, partials: list["_Sums"]) -> "_Sums":
        """Sum the counts by key, sorted by key, keeping an arbitrary source block for each."""
        fields = zip(*(vars(partial_sums).values() for partial_sums in partials))
        keys, counts, blocks, key_indices = map(np.concatenate, fields)
        sort_order, keys = sort_hashes(keys)
        starts = run_starts(keys)
        sums = np.add.reduceat(counts.take(sort_order, 0), starts)
        first_indices = sort_order[starts]
        return cls(
            keys[starts], sums, blocks[first_indices], key_indices[first_indices]
        )

    @classmethod
    def of(cls, batches: Batches, width: int) -> "_Sums":
        """Aggregate a shard's records, holding only its distinct keys and a bounded buffer."""
        partials, buffered_keys = [], 0
        for batch in split_batches(batches, "keys", 8 * KEYS_PER_BATCH):
            if buffered_keys > KEYS_PER_BATCH:
                partials, buffered_keys = [cls.merge(partials)], 0
            partials.append(cls.unpack(batch, width))
            buffered_keys += len(partials[-1].keys)
        return cls.merge(partials)

    def tally(self) -> list[int]:
        """Return the sums of the last column and COUNT, then counts of counts for 1-4 and 5+."""
        counts = self.counts[:, COUNT]
        counts_of_counts = np.bincount(counts.clip(max=5), minlength=6)[1:]
        return [self.counts[:, -1].sum(), counts.sum(), *counts_of_counts]

    def witnesses(self, shard: pa.Scalar) -> pa.RecordBatch:
        """Return a row per block with the delta-encoded index and count of each key it represents."""
        block_codes = pa.array(self.blocks).dictionary_encode().indices.to_numpy()
        sort_order = np.argsort(
            block_codes.astype(np.min_scalar_type(block_codes.max())), kind="stable"
        )
        (blocks, offsets), key_indices = (
            find_runs(self.blocks[sort_order]),
            self.places[sort_order],
        )
        deltas = np.diff(key_indices, prepend=0)
        deltas[offsets[:-1]] = key_indices[offsets[:-1]]
        return pa.record_batch(
            {
                "shard": pa.repeat(shard, len(blocks)),
                "block": blocks,
                **pack_counts(
                    np.column_stack([deltas, self.counts[sort_order, COUNT]]), offsets
                ),
                "tally": [self.tally()] + [None] * (len(blocks) - 1),
            }
        )


def _scatter_counts_to_positions(
    representatives_df: DataFrame, blocks: Blocks, table: HashTable, order: int
) -> DataFrame:
    """Return a row per block with each n-gram's count at its representative position, else 0."""
    address = blocks.address

    def scatter_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, key_ranks = Block.fetch(address, key[0].as_py()).distinct(order)
        key_positions = np.empty(len(keys), np.int64)
        position_counts = np.zeros((len(key_ranks), 1), np.int64)
        key_positions[key_ranks] = np.arange(len(key_ranks))
        batch = pa.concat_batches(batches)
        deltas, counts = unpack_counts(batch, 2).T
        offsets = to_byte_buffer(batch["small"])[1] // 2
        delta_sums = lengths_to_offsets(deltas)
        base_indices = (
            table.shard_of(keys).searchsorted(batch["shard"]) - delta_sums[offsets[:-1]]
        )
        position_counts[
            key_positions[delta_sums[1:] + np.repeat(base_indices, np.diff(offsets))], 0
        ] = counts
        packed = pack_counts(position_counts, np.array([0, len(key_ranks)]))
        yield pa.record_batch({"block": [key[0].as_py()], **packed})

    return blocks.grouped(representatives_df).applyInArrow(
        scatter_block, f"block long, {COUNTS_SCHEMA}"
    )


def _iter_count_contributions(
    block: Block, order: int, source: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield each position's contribution to its n-gram's counts, one table column at a time."""
    text_positions = block.places()
    if "small" in source.column_names:
        higher_order_counts = unpack_counts(source, 1).ravel()
        # An n-gram at the start of a text has no left context, so it keeps its raw count.
        yield np.where(
            text_positions < order, higher_order_counts, higher_order_counts > 0
        )
    else:
        higher_order_counts = np.zeros(len(text_positions), np.int64)
        yield text_positions > 0
    next_counts = np.roll(higher_order_counts, -1)
    yield from (
        next_counts,
        next_counts == 1,
        next_counts == 2,
        next_counts > 2,
        text_positions > 0,
    )


def _count_shards(
    sources_df: DataFrame, blocks: Blocks, table: HashTable, order: int, shards: range
) -> DataFrame:
    """Count and write a range of table shards, and return their representative occurrences."""
    address = blocks.address

    def aggregate_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, (source,) = Block.fetch(address, key[0].as_py()), batches
        keys = block.keys(order)
        key_shards = table.shard_of(keys)
        positions = np.flatnonzero(
            (key_shards >= shards.start) & (key_shards < shards.stop)
        )
        sort_order, keys = sort_hashes(keys[positions])
        positions, (keys, run_offsets) = positions[sort_order], find_runs(keys)
        columns = islice(_iter_count_contributions(block, order, source), table.width)
        sums = [
            np.diff(lengths_to_offsets(column[positions])[run_offsets])
            for column in columns
        ]
        shard_ids, offsets = table.by_shard(keys)
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int32),
                "block": pa.repeat(key[0], len(shard_ids)),
                "keys": to_binary_array(keys, offsets),
                **pack_counts(np.column_stack(sums), offsets),
            }
        )

    def merge_and_write_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = _Sums.of(batches, table.width)
        table.write_shard(key[0].as_py(), sums.keys, sums.counts)
        if len(sums.keys):
            yield sums.witnesses(key[0])

    # Add a placeholder row per shard, so empty shards are written too and a missing file is an error.
    placeholders_df = sources_df.sparkSession.range(
        shards.start, shards.stop, numPartitions=1
    ).selectExpr(
        "int(id) shard",
        "0L block",
        "X'' keys",
        "X'' small",
        "CAST(array() AS array<long>) large",
    )
    records_df = (
        blocks.grouped(sources_df)
        .applyInArrow(aggregate_block, _RECORD_SCHEMA)
        .union(placeholders_df)
    )
    num_partitions = max(
        len(shards) // _SHARDS_PER_TASK, min(len(shards), blocks.cores)
    )
    return (
        records_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(merge_and_write_shard, _REPRESENTATIVE_SCHEMA)
    )


def count_ngrams_of_order(
    blocks: Blocks,
    higher_order_df: DataFrame | None,
    table: HashTable,
    order: int,
    max_passes: int,
    scratch: Scratch,
) -> tuple[DataFrame, list[int]]:
    """Write the count table for one order, given this function's output for the order above, if any.

    Returns the counts at the representative positions and the table's summary statistics (see
    `_Sums.tally`). Shards are counted in up to `max_passes` passes, each of which uses all cores
    and then releases its shuffle files.
    """
    sources_df = (
        blocks.listing.select("block")
        if higher_order_df is None
        else scratch.keep(higher_order_df)
    )
    shards = range(table.shards)
    shards_per_pass = max(ceil(table.shards / max_passes), 2 * blocks.cores)
    pass_dfs = [
        scratch.keep(
            _count_shards(
                sources_df,
                blocks,
                table,
                order,
                shards[start : start + shards_per_pass],
            )
        )
        for start in shards[::shards_per_pass]
    ]
    representatives_df = reduce(DataFrame.union, pass_dfs)
    stats = representatives_df.agg(
        *(coalesce_zero(F.sum(F.col("tally")[i])) for i in range(7))
    ).first()
    return _scatter_counts_to_positions(
        representatives_df.drop("tally"), blocks, table, order
    ), list(stats)
