"""Count tables with 64-bit keys, stored as sorted arrays that workers memory-map.

A table is range-partitioned into shards by key. Keys are shuffled to their shard in batches, and
only the tasks that receive those batches map the shard. Lookup cost is therefore independent of
the number of shards, no machine needs the whole table, and its metadata is just a few numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillroll.llm.array_files import map_array, write_arrays
from tillroll.llm.batches import to_list_array, run_starts
from tillroll.llm.words import to_binary_array, to_byte_buffer

KEYS_PER_BATCH = 1 << 19

# Each count takes one byte in `small`. Counts that overflow are marked there and stored in `large`.
COUNTS_SCHEMA = "small binary, large array<long>"
_OVERFLOW_MARKER = 255

# Keys are stored as three fields. Sorted keys have long runs of one head, so it is run-length encoded.
_KEY_DTYPE = np.dtype([("tail", "<u2"), ("body", "<u4"), ("head", "<u2")])
_ARRAY_NAMES = ("heads", "bodies", "tails", "codes", "counts")


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode a count matrix as `COUNTS_SCHEMA` columns, with one record per range of `offsets`."""
    small_counts = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    overflow_indices = np.flatnonzero(small_counts == _OVERFLOW_MARKER)
    return {
        "small": to_binary_array(small_counts, offsets),
        "large": to_list_array(
            counts.take(overflow_indices),
            np.searchsorted(overflow_indices, offsets * counts.shape[1]),
        ),
    }


def unpack_counts(rows: pa.RecordBatch, width: int) -> np.ndarray:
    """Decode the records produced by `pack_counts` into a single count matrix."""
    small_counts = to_byte_buffer(rows["small"])[0]
    counts = small_counts.astype(np.int64)
    counts[small_counts == _OVERFLOW_MARKER] = rows["large"].flatten().to_numpy()
    return counts.reshape(-1, width)


def unpack_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the binary `keys` column into a flat key array and per-row offsets."""
    data, offsets = to_byte_buffer(rows["keys"])
    return data.view(np.uint64), offsets // 8


def sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the `argsort` indices and the sorted values of an array of hashes.

    Packing each index into the low bits lets one plain sort produce both. A second sort is only
    needed when hashes that differ only in those bits end up out of order.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        return order[exact_order], keys[exact_order]
    return order, keys


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal elements, and the run offsets."""
    starts = run_starts(values)
    return values[starts], np.append(starts, len(values))


@dataclass(frozen=True)
class HashTable:
    """A sharded count table, described by its location, shard count and number of counts per key."""

    address: str
    shards: int
    width: int

    def by_shard(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group sorted keys by shard, returning the shard ids and the offsets of their keys."""
        return find_runs(self.shard_of(sorted_keys))

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key. Shard ids are non-decreasing in key order."""
        return ((keys >> 32) * self.shards >> 32).view(np.int64)

    def write_shard(
        self, shard: int, sorted_keys: np.ndarray, counts: np.ndarray
    ) -> None:
        """Write a shard. Count rows are dictionary-encoded because few of them are distinct."""
        key_fields = sorted_keys.astype("<u8").view(_KEY_DTYPE)
        heads, offsets = find_runs(key_fields["head"])
        encoded = to_binary_array(
            counts, np.arange(len(counts) + 1)
        ).dictionary_encode()
        write_arrays(
            self.address,
            f"shard-{shard}",
            heads=np.column_stack([heads, offsets[:-1], offsets[1:]]),
            bodies=key_fields["body"].copy(),
            tails=key_fields["tail"].copy(),
            codes=encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            counts=to_byte_buffer(encoded.dictionary)[0]
            .view(np.int64)
            .reshape(-1, self.width),
        )

    def map_shard(self, shard: int) -> Callable[[np.ndarray], np.ndarray]:
        """Memory-map a shard and return a key-to-counts lookup function. Missing keys get zeros."""
        arrays = (
            map_array(self.address, f"shard-{shard}", name) for name in _ARRAY_NAMES
        )
        heads, bodies, tails, codes, counts = arrays
        head_ranges = {head: (start, stop) for head, start, stop in heads.tolist()}
        counts = np.vstack([counts, np.zeros(self.width, np.int64)])

        def lookup(keys: np.ndarray) -> np.ndarray:
            key_fields = keys.astype("<u8").view(_KEY_DTYPE)
            key_indices = np.argsort(key_fields["head"], kind="stable")
            query_bodies, (query_heads, offsets) = key_fields["body"][
                key_indices
            ], find_runs(key_fields["head"][key_indices])
            positions, ends = np.empty((2, len(keys)), np.int64)
            for head, (low, high) in zip(
                query_heads.tolist(), pairwise(offsets.tolist())
            ):
                start, stop = head_ranges.get(head, (0, 0))
                positions[low:high] = start + bodies[start:stop].searchsorted(
                    query_bodies[low:high]
                )
                ends[low:high] = stop

            result_codes = np.full(len(keys), len(counts) - 1)
            is_pending = positions < ends
            while is_pending.any():
                key_indices = key_indices[is_pending]
                positions = positions[is_pending]
                ends = ends[is_pending]
                same_body = bodies[positions] == key_fields["body"][key_indices]
                found = same_body & (
                    tails[positions] == key_fields["tail"][key_indices]
                )
                result_codes[key_indices[found]] = codes[positions[found]]
                positions += 1
                is_pending = same_body & ~found & (positions < ends)
            return counts.take(result_codes, 0)

        return lookup
