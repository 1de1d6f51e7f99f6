"""Difference-cover anchor sampling and match extension.

A difference cover is a set of residues modulo a period whose pairwise differences give every
residue. Whenever two documents share a window, some offset smaller than the period falls on a cover
position in both. It is therefore enough to hash the shorter windows at those positions, called
anchors, to find every match (Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction
and checking", 2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm.batches import concat_ranges, run_starts
from tillroll.llm.words import Words

# Periods with a perfect difference cover, which minimizes the anchor count (e.g. 6 per 31 words).
_PERIODS = (1, 3, 7, 13, 21, 31)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences give every residue modulo `period`."""
    if period == 1:
        return (0,)
    for size in count():
        for rest in combinations(range(2, period), size):
            cover = (0, 1, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def _extract_phrases(
    words: Words, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Return each row's words in `[starts, ends)`, clipped to its text. See `Words.joined`."""
    byte_offsets = np.append(words.starts, len(words.data))
    word_counts = words.counts[rows]
    byte_starts, byte_ends = (
        byte_offsets[words.first[rows] + bound.clip(0, word_counts)].tolist()
        for bound in (starts, ends)
    )
    return map(words.data.tobytes().__getitem__, map(slice, byte_starts, byte_ends))


def _hash_phrases(phrases: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, phrases), np.uint64).view(np.int64)


@dataclass(frozen=True)
class Anchoring:
    """Sampling scheme for anchors of `length` words.

    A window that contains an anchor extends at most `reach` words beyond it on either side.
    """

    length: int
    reach: int
    cover: tuple[int, ...]

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Choose anchors that span at least 2/5 of the window, to limit chance matches."""
        period = max(period for period in _PERIODS if 5 * (period - 1) <= 3 * window)
        return cls(window - period + 1, period - 1, difference_cover(period))

    def anchors(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the row index, word position, hash and context hash of each anchor.

        The context hash covers the anchor plus `reach` words on each side, and also encodes which
        side is truncated by a text boundary. Texts shorter than one window have no anchors.
        """
        counts = (words.counts - self.length + 1) * (
            words.counts >= self.length + self.reach
        )
        positions = concat_ranges(np.zeros_like(counts), counts)
        is_anchor = np.isin(np.arange(self.reach + 1), self.cover)[
            positions % (self.reach + 1)
        ]
        rows = np.repeat(np.arange(len(counts)), counts)[is_anchor]
        starts = positions[is_anchor]
        ends = starts + self.length
        context_hashes = _hash_phrases(
            _extract_phrases(words, rows, starts - self.reach, ends + self.reach)
        )
        context_hashes ^= np.minimum(starts, self.reach)
        return (
            rows,
            starts,
            _hash_phrases(_extract_phrases(words, rows, starts, ends)),
            context_hashes,
        )

    def contexts(self, words: Words, rows: np.ndarray, starts: np.ndarray) -> dict:
        """Return the `anchor` hash at each position and the words `before` and `after` it."""
        ends = starts + self.length
        return {
            "anchor": _hash_phrases(_extract_phrases(words, rows, starts, ends)),
            "before": pa.array(
                _extract_phrases(words, rows, starts - self.reach, starts), pa.string()
            ),
            "after": pa.array(
                _extract_phrases(words, rows, ends, ends + self.reach), pa.string()
            ),
        }


class _AnchorContext:
    """Longest common prefix (LCP) index of the context on one side of each anchor occurrence.

    Occurrences are sorted by anchor and then by their context words, read outward from the anchor.
    """

    def __init__(
        self, anchors: np.ndarray, texts: pa.StringArray, reach: int, backwards: bool
    ):
        words = Words.of(texts)
        rows, self.lengths = words.rows(), words.counts
        positions = np.arange(len(words)) - words.first[rows]
        sort_keys = np.full((len(texts), reach + 1), -1, np.int32)
        sort_keys[:, 0] = np.unique(anchors, return_inverse=True)[1]
        sort_keys[
            rows, self.lengths[rows] - positions if backwards else positions + 1
        ] = words.vocabulary()[1]
        order = np.argsort(sort_keys.view(f"S{4 * (reach + 1)}").ravel())
        prefix_matches = np.logical_and.accumulate(
            sort_keys[order[1:]] == sort_keys[order[:-1]], axis=1
        )
        self._common = np.append(0, prefix_matches.sum(1)) - 1
        self._place = np.argsort(order)

    def classes(self, num_words: int) -> np.ndarray:
        """Return class ids shared by occurrences that match for `num_words` words on this side."""
        return np.cumsum(self._common < num_words)[self._place]


def extend(occurrences: pa.RecordBatch, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the words before and after each occurrence in windows shared with an earlier document.

    `occurrences` must contain every occurrence of the anchors it includes, with the columns
    `anchor`, `doc_id`, `before` and `after`. Two occurrences share a window if their match extends
    by a total of `reach` words across both sides. Both counts are -1 for an occurrence with no such
    window. Pairs of occurrences are never materialized.
    """
    anchors = occurrences["anchor"].to_numpy()
    doc_ids = occurrences["doc_id"].to_numpy()
    before = _AnchorContext(anchors, occurrences["before"], reach, backwards=True)
    after = _AnchorContext(anchors, occurrences["after"], reach, backwards=False)
    left, right = np.full((2, len(occurrences)), -1)
    for num_before in range(reach + 1):
        window_keys = before.classes(num_before) * (
            len(occurrences) + 1
        ) + after.classes(reach - num_before)
        candidates = np.flatnonzero(
            (before.lengths >= num_before) & (after.lengths >= reach - num_before)
        )
        candidates = candidates[np.argsort(window_keys[candidates], kind="stable")]
        starts = run_starts(window_keys[candidates])
        min_doc_ids = np.minimum.reduceat(doc_ids[candidates], starts).repeat(
            np.diff(starts, append=len(candidates))
        )
        duplicates = candidates[doc_ids[candidates] > min_doc_ids]
        left[duplicates], right[duplicates] = num_before, np.maximum(
            right[duplicates], reach - num_before
        )
    return left, right
