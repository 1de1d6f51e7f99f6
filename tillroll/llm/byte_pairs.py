"""The three steps of speculative byte-pair encoding (BPE), each vectorized across words.

Two tokens are compatible if encoding their concatenated bytes yields the same two tokens. A token
sequence is the encoding of its bytes if and only if all adjacent pairs are compatible (Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023), so any candidate can be verified pair by pair.

Words are passed as a byte buffer and offsets. Encodings are byte-aligned: each position holds the
token that starts there, or `NONE`. For vocabularies with end-of-word markers, `WORD_END` is added
to the last byte of each word, making it a distinct symbol in the alphabet.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillroll.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
)

NONE = -1
WORD_END = 256
_ALPHABET_SIZE = 2 * WORD_END
_NO_MERGE_RANK = np.iinfo(np.int32).max
_PIECE_BYTES = 48


@dataclass(frozen=True)
class Trie:
    """Trie of token bytes. Edge `n`, keyed by `_ALPHABET_SIZE * node + byte`, leads to node `n + 1`."""

    edges: pd.Index
    tokens: np.ndarray

    @classmethod
    def of(cls, token_ids: Mapping[Sequence[int], int]) -> "Trie":
        """Build a trie from a vocabulary, which must contain every single-byte token."""
        nodes, terminal_nodes = {}, []
        for token_bytes in token_ids:
            node = 0
            for byte in token_bytes:
                node = nodes.setdefault(_ALPHABET_SIZE * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        tokens = np.full(len(nodes) + 1, NONE, np.int32)
        tokens[terminal_nodes] = list(token_ids.values())
        return cls(pd.Index(list(nodes)), tokens)

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest token starting at each byte, within its word, and its end offset."""
        token, end = np.empty((2, len(data)), np.int32)
        start = cursor = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            node = self.edges.get_indexer(_ALPHABET_SIZE * node + data[cursor]) + 1
            cursor = cursor + 1
            matched = np.flatnonzero(self.tokens[node] != NONE)
            token[start[matched]], end[start[matched]] = (
                self.tokens[node[matched]],
                cursor[matched],
            )
            active = np.flatnonzero((node > 0) & ~word_ends[cursor])
            start = start[active]
            cursor = cursor[active]
            node = node[active]
        return token, end

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each non-empty word by greedy longest match, from left to right."""
        word_ends = np.zeros(len(data) + 1, bool)
        word_ends[offsets] = True
        token, end = self._longest_matches(data, word_ends)
        # Pointer jumping doubles the stride each iteration, so long words need few iterations.
        jump = np.append(np.where(word_ends[end], len(data), end), len(data))
        token_starts = offsets[:-1]
        while (in_word := jump[token_starts] < len(data)).any():
            token_starts = np.concatenate([token_starts, jump[token_starts[in_word]]])
            jump = jump[jump]
        encoding = np.full(len(data), NONE, np.int32)
        encoding[token_starts] = token[token_starts]
        return encoding


@dataclass(frozen=True)
class Merges:
    """BPE merge rules in rank order, with each token's merge rank (`born`) and pair (`parts`)."""

    byte_ids: np.ndarray
    pairs: pd.Index
    results: np.ndarray
    born: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, byte_ids: np.ndarray, rules: np.ndarray, vocab_size: int) -> "Merges":
        """Build the merge table from `rules`, rows of (left, right, merged) ids in rank order."""
        left, right, results = rules.T
        ranks = np.arange(len(rules))
        token_ranks = np.full(vocab_size, -1)
        parts = np.zeros((2, vocab_size), np.int32)
        token_ranks[results], parts[:, results] = ranks, (left, right)
        if (token_ranks[results] != ranks).any() or (
            np.maximum(token_ranks[left], token_ranks[right]) >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, later than those of its parts"
            )
        return cls(
            byte_ids,
            pd.Index(left.astype(np.int64) * vocab_size + right),
            results,
            token_ranks,
            parts,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) * len(self.born) + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the compatible token pairs. Each token must encode to itself.

        The merges that produced both tokens are undone in reverse order. A pair is incompatible if,
        at any step, the two tokens at its boundary would have merged with each other before either
        merged within its own side.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(pair_indices):
            merges_across = self._ranks(left, right) < rank_limit
            is_compatible[pair_indices[merges_across]] = False
            undecided = np.flatnonzero(
                ~merges_across & (self.born[left] + self.born[right] > -2)
            )
            pair_indices = pair_indices[undecided]
            left = left[undecided]
            right = right[undecided]
            # Equal ranks merge leftmost first, so a boundary merge precedes one in the right token.
            undo_left = self.born[left] > self.born[right]
            rank_limit = np.where(undo_left, self.born[left], self.born[right] + 1)
            left = np.where(undo_left, self.parts[1, left], left)
            right = np.where(undo_left, right, self.parts[0, right])
        return is_compatible

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode words with exact BPE, applying each word's lowest-ranked merge per iteration."""
        encoding = self.byte_ids[data]
        positions = np.arange(len(data))
        word_ids = offsets_to_row_indices(offsets)
        ranks = np.empty(len(data), np.int32)
        is_stale = np.ones(len(data), bool)
        while len(positions):
            ranks[is_stale] = _NO_MERGE_RANK
            pair_starts = np.flatnonzero(
                is_stale[:-1] & (word_ids[:-1] == word_ids[1:])
            )
            ranks[pair_starts] = self._ranks(
                encoding[positions[pair_starts]], encoding[positions[pair_starts + 1]]
            )
            word_starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ranks)),
            )
            is_active = min_ranks != _NO_MERGE_RANK
            merged = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            encoding[positions[merged]], encoding[positions[merged + 1]] = (
                self.results[ranks[merged]],
                NONE,
            )
            is_active[merged + 1] = False
            is_stale = np.zeros(len(ranks), bool)
            is_stale[merged] = is_stale[merged - 1] = True
            active = np.flatnonzero(is_active)
            positions = positions[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            is_stale = is_stale[active]
        return encoding

    def apply_in_pieces(
        self, data: np.ndarray, offsets: np.ndarray, piece_bytes: int = _PIECE_BYTES
    ) -> np.ndarray:
        """Return the same encoding as `apply` without rescanning a long word for every merge rule.

        Words are split into pieces that are encoded independently. If the tokens at a boundary are
        incompatible, a window around it is re-encoded and the window's ends become the next
        boundaries to check. The window doubles each iteration, at worst covering the whole word.
        """
        piece_counts = -(-np.diff(offsets) // piece_bytes)
        boundaries = np.repeat(
            offsets[:-1], piece_counts
        ) + piece_bytes * concat_ranges(0 * piece_counts, piece_counts)
        encoding = self.apply(data, np.append(boundaries, len(data)))
        radius = 2
        while len(boundaries := boundaries[~np.isin(boundaries, offsets)]):
            token_starts = np.append(np.flatnonzero(encoding != NONE), len(data))
            right_indices = np.searchsorted(token_starts, boundaries)
            conflicts = right_indices[
                ~self.compatible(
                    encoding[token_starts[right_indices - 1]], encoding[boundaries]
                )
            ]
            word_ids = np.searchsorted(offsets, token_starts[conflicts]) - 1
            low, high = _merge_overlapping_ranges(
                np.maximum(
                    token_starts.take(conflicts - radius, mode="clip"),
                    offsets[word_ids],
                ),
                np.minimum(
                    token_starts.take(conflicts + radius, mode="clip"),
                    offsets[word_ids + 1],
                ),
            )
            window_positions = concat_ranges(low, high - low)
            encoding[window_positions] = self.apply(
                data[window_positions], lengths_to_offsets(high - low)
            )
            boundaries = np.union1d(low, high)
            radius = 2 * radius
        return encoding


def _merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. Both `starts` and `ends` must be sorted in ascending order."""
    overlaps = np.flatnonzero(starts[1:] < ends[:-1])
    return np.delete(starts, overlaps + 1), np.delete(ends, overlaps)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, starting with the leftmost."""
    runs = run_starts(pair_starts - np.arange(len(pair_starts)))
    return pair_starts[
        (
            pair_starts
            - np.repeat(pair_starts[runs], np.diff(runs, append=len(pair_starts)))
        )
        % 2
        == 0
    ]
