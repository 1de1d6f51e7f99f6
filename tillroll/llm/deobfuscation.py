"""Reverse leetspeak, inserted spacing and character repetition with a noisy-channel model.

The candidate decodings of a text form a lattice. Viterbi search finds the path that minimizes the
obfuscation cost plus the cost of the restored text under a character model.

A gap between words may be obfuscation if it separates single characters, or if a lexicon entry
could span it. Every other gap is a word boundary in all paths, so the spans between those gaps are
decoded independently in one batch. Each distinct span is decoded once, regardless of its length.
"""

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import to_numpy_mask, lengths_to_offsets
from tillroll.llm.character_model import CharacterModel, normalize_texts
from tillroll.llm.lattices import HOMOGLYPHS, SKELETON_TABLE, WORD_BYTES, Lattice
from tillroll.llm.viterbi import find_best_arcs
from tillroll.llm.words import (
    Words,
    build_byte_class_table,
    to_code_points,
    from_code_points,
    replace_byte_ranges,
)

_WORD_RUNS = build_byte_class_table(WORD_BYTES)


def decode(spans: pa.StringArray, model: CharacterModel) -> pa.StringArray:
    """Return the lowest-cost decoding of each span."""
    lattice = Lattice.of(spans)
    best_arcs = find_best_arcs(lattice, model)
    input_lengths = np.diff(lattice.cuts)
    is_literal = lattice.literal[best_arcs]
    output_lengths = np.where(is_literal, input_lengths, lattice.copies[best_arcs])
    code_points = np.repeat(lattice.letters[best_arcs], output_lengths)
    code_points[np.repeat(is_literal, output_lengths)] = lattice.points[
        np.repeat(is_literal, input_lengths)
    ]
    return from_code_points(
        code_points, lengths_to_offsets(output_lengths)[lattice.first_mark]
    )


def _build_skeleton_trie(lexicon: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the skeleton trie's transition table (0 for no edge) and its terminal node mask."""
    edges, terminal_nodes = {}, []
    for entry in lexicon:
        node = 0
        for byte, _ in groupby(entry.strip().encode().translate(SKELETON_TABLE)):
            node = edges.setdefault(256 * node + byte, len(edges) + 1)
        terminal_nodes.append(node)
    transitions = np.zeros(256 * (len(edges) + 1), np.int32)
    transitions[list(edges)] = list(edges.values())
    return transitions, np.isin(np.arange(len(edges) + 1), terminal_nodes)


def _find_joinable_gaps(words: Words, lexicon: Sequence[str]) -> np.ndarray:
    """Flag each word that a lexicon entry could extend into from the start of an earlier word.

    Words and entries are compared as skeletons: gaps are removed, repeats are collapsed, and
    homoglyphs are mapped to letters.
    """
    transitions, is_terminal = _build_skeleton_trie(lexicon)
    gap_bytes = bytes(set(range(256)) - set(WORD_BYTES))
    letters = np.frombuffer(
        words.data.tobytes().translate(SKELETON_TABLE, gap_bytes) + b" ", np.uint8
    )
    is_run_start = np.append(True, letters[1:] != letters[:-1])
    starts = (
        np.cumsum(is_run_start, dtype=np.int32)[
            lengths_to_offsets(words.ends - words.starts)
        ]
        - 1
    )
    skeleton = letters[is_run_start]
    match_ends = np.zeros(len(words) + 1, np.int64)
    word_ids = np.arange(len(words))
    nodes = np.zeros(len(words), np.int32)
    positions = starts[:-1]
    while len(word_ids):
        nodes = transitions.take(256 * nodes + skeleton.take(positions))
        active = np.flatnonzero(nodes)
        word_ids = word_ids[active]
        nodes = nodes[active]
        positions = positions[active]
        matched = np.flatnonzero(
            is_terminal[nodes] & (starts[word_ids + 1] <= positions)
        )
        match_ends[word_ids[matched] + 1] = np.searchsorted(
            starts, positions[matched], "right"
        )
        positions = positions + 1
    return np.maximum.accumulate(match_ends) > np.arange(len(match_ends))


def _build_candidate_spans(texts: pa.StringArray, lexicon: Sequence[str]) -> Words:
    """Split normalized texts into words, merging them across gaps that may be obfuscation."""
    words = Words.of(texts, _WORD_RUNS)
    starts = words.starts
    ends = words.ends
    data = words.data
    is_single_char = ends - starts == 1 + np.searchsorted(
        [0xC0, 0xE0, 0xF0], data[starts], "right"
    )
    is_joined = np.zeros(len(words) + 1, bool)
    is_joined[1:-1] = is_single_char[:-1] & is_single_char[1:]
    is_joined[words.first] = False
    is_joined &= np.roll(is_joined, 1) | np.roll(is_joined, -1)
    is_joined |= _find_joinable_gaps(words, lexicon)
    is_joined[words.first] = False
    return Words(
        data,
        starts[~is_joined[:-1]],
        ends[~is_joined[1:]],
        lengths_to_offsets(~is_joined[:-1])[words.first],
    )


def _is_ambiguous(spans: pa.StringArray) -> np.ndarray:
    """Flag spans with a gap, homoglyph or repeated character. Others have only one decoding."""
    code_points, offsets = to_code_points(spans)
    unambiguous_bytes = set(WORD_BYTES) - set(map(ord, HOMOGLYPHS))
    is_ambiguous_char = ~np.isin(np.arange(129), list(unambiguous_bytes)).take(
        code_points, mode="clip"
    )
    return (
        np.diff(
            lengths_to_offsets(
                is_ambiguous_char | (code_points == np.roll(code_points, 1))
            )[offsets]
        )
        > 0
    )


def deobfuscate(texts: pa.StringArray, model: CharacterModel) -> pa.StringArray:
    """Lowercase texts and restore obfuscated words."""
    texts = normalize_texts(texts)
    spans = _build_candidate_spans(texts, model.lexicon)
    distinct_spans, span_ids = spans.vocabulary()
    is_changed = _is_ambiguous(distinct_spans)
    ambiguous_spans = distinct_spans.filter(is_changed)
    decoded = decode(ambiguous_spans, model)
    is_changed[is_changed.copy()] = differs = to_numpy_mask(
        pc.not_equal(decoded, ambiguous_spans)
    )
    changed_indices = np.flatnonzero(is_changed[span_ids])
    replacements = decoded.filter(differs).take(
        lengths_to_offsets(is_changed)[span_ids[changed_indices]]
    )
    return replace_byte_ranges(
        texts, spans.starts[changed_indices], spans.ends[changed_indices], replacements
    )
