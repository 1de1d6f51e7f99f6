"""Find words at edit distance 1 using a bit-sliced position index.

For each position and letter, the index stores a bitset of the words with that letter at that
position. A probe scans the bitsets of its letters from left to right and maintains two sets, packed
64 words per 64-bit lane: exact matches so far, and matches within one edit. For a probe that is one
letter longer, the second set is advanced with the probe's letters shifted by one position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillroll.llm.batches import concat_ranges, split_by_weight

_LANES_PER_BATCH = 1 << 16
_LOW_BIT_MASKS = np.array([2**num_bits - 1 for num_bits in range(65)], np.uint64)


@dataclass(frozen=True)
class PositionIndex:
    """Bit-sliced index where `bitsets[position, letter, n]` covers words `64 * n` to `64 * n + 63`."""

    bitsets: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, alphabet_size: int) -> "PositionIndex":
        """Index equal-length words, given one per column as letter codes in `[0, alphabet_size)`."""
        word_length, num_words = words.shape
        bitsets = np.zeros((word_length, alphabet_size, -(-num_words // 64)), np.uint64)
        lane, bit = np.divmod(np.arange(num_words), 64)
        flat_indices = (
            np.arange(word_length)[:, None] * alphabet_size + words
        ) * bitsets.shape[2] + lane
        np.add.at(
            bitsets.reshape(-1),
            flat_indices.ravel(),
            np.tile(_LOW_BIT_MASKS[bit] + 1, word_length),
        )
        return cls(bitsets)

    def neighbours(
        self,
        probes: np.ndarray,
        is_longer: np.ndarray,
        can_delete_last: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, word) index pairs at edit distance 1, within each probe's `[start, stop)`.

        `probes` has one probe per column and one more row than the indexed words. The extra row is
        used only where `is_longer` is set; the edit is then a deletion, and otherwise a
        substitution. A longer probe matches a word that is its prefix only if `can_delete_last`
        is set.
        """
        lane_counts = np.where(stop > start, (stop - 1) // 64 - start // 64 + 1, 0)
        for batch in split_by_weight(lane_counts, _LANES_PER_BATCH):
            probe_idx = np.repeat(
                np.arange(batch.start, batch.stop), lane_counts[batch]
            )
            lane = concat_ranges(start[batch] // 64, lane_counts[batch])
            start_mask, stop_mask = (
                _LOW_BIT_MASKS[(bound[probe_idx] - 64 * lane).clip(0, 64)]
                for bound in (start, stop)
            )
            exact = stop_mask & ~start_mask
            one_edit = np.zeros(len(lane), np.uint64)
            shift = is_longer[probe_idx].astype(np.int64)
            substitution_mask = _LOW_BIT_MASKS[64 - 64 * shift]
            for position, bitsets in enumerate(self.bitsets):
                shifted = bitsets[probes[position + shift, probe_idx], lane]
                one_edit = one_edit & shifted | exact & (shifted | substitution_mask)
                exact &= bitsets[probes[position, probe_idx], lane]
            matches = np.where(
                can_delete_last[probe_idx], one_edit | exact, one_edit & ~exact
            )

            nonzero_idx = np.flatnonzero(matches)
            bits = np.unpackbits(
                matches[nonzero_idx].astype("<u8").view(np.uint8), bitorder="little"
            )
            match_idx, bit = np.divmod(np.flatnonzero(bits), 64)
            yield probe_idx[nonzero_idx[match_idx]], 64 * lane[
                nonzero_idx[match_idx]
            ] + bit
