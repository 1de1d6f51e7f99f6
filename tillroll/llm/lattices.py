"""Noisy channel model: the candidate decodings of a text span and the cost of each obfuscation.

A span is segmented into marks. A mark is either a run of one character, of any length, or a whole
gap between words. It can decode to itself, to one or two copies of a letter, or to nothing.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import lengths_to_offsets, offsets_to_row_indices
from tillroll.llm.character_model import EDGE, code_points_to_symbols
from tillroll.llm.words import DIGITS, LETTERS, to_code_points

# Symbols commonly substituted for letters, mapped to the letters each can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Bytes allowed in an obfuscated word. Any run of other bytes is a gap.
WORD_BYTES = LETTERS + DIGITS + "".join(HOMOGLYPHS).encode()
# Translation table that maps a letter and its homoglyphs to one canonical character.
SKELETON_TABLE = bytes.maketrans(
    ("".join(HOMOGLYPHS) + "l").encode(),
    ("".join(letters[0] for letters in HOMOGLYPHS.values()) + "i").encode(),
)

# Costs in nats: the negative log probability of each kind of obfuscation.
_LOOKALIKE, _STRETCHED, _DOUBLED = 2.0, 1.5, 6.0
_SPACED_OUT = 0.5
_SPLIT_BY_SIGN = 3.0
_SPLIT_BY_BLANK = 6.0
# Symbols between letters are rare in plain text, but the model treats them all as word boundaries.
_OUTER_SIGN, _INNER_SIGN = 1.0, 6.0
# Maximum number of consecutive copies of a letter in a valid word.
MAX_REPEATS = 3


@dataclass(frozen=True)
class Lattice:
    """A lattice of candidate decodings for a batch of spans, stored as flat arrays.

    Span `s` starts at mark `first_mark[s]`. Mark `m` starts at code point `cuts[m]`, and its arcs
    at `first_arc[m]`. An arc emits its code point in `letters`, repeated `copies` times. A
    `literal` arc leaves the mark unchanged, although the model reads a run of symbols or a gap as
    a single word boundary.
    """

    points: np.ndarray
    cuts: np.ndarray
    first_mark: np.ndarray
    first_arc: np.ndarray
    letters: np.ndarray
    copies: np.ndarray
    costs: np.ndarray
    literal: np.ndarray

    @classmethod
    def of(cls, spans: pa.StringArray) -> "Lattice":
        """Build the lattice for non-empty plain text spans that neither start nor end with a gap."""
        code_points, offsets = to_code_points(spans)
        is_word_char = np.isin(np.arange(129), list(WORD_BYTES)).take(
            code_points, mode="clip"
        )
        masked_points = code_points * is_word_char
        is_mark_start = np.ones(len(code_points) + 1, bool)
        is_mark_start[1:-1] = masked_points[1:] != masked_points[:-1]
        is_mark_start[offsets] = True
        mark_offsets = np.flatnonzero(is_mark_start)
        first_mark = np.searchsorted(mark_offsets, offsets)
        has_whitespace = (
            np.diff(lengths_to_offsets(code_points <= ord(" "))[mark_offsets]) > 0
        )

        arcs = [
            [
                mark_indices,
                *(np.broadcast_to(value, len(mark_indices)) for value in values),
            ]
            for mark_indices, *values in _arcs(
                masked_points[mark_offsets[:-1]],
                np.diff(mark_offsets),
                has_whitespace,
                first_mark,
            )
        ]
        mark_indices, *columns = map(np.concatenate, zip(*arcs))
        order = np.argsort(mark_indices, kind="stable")
        first_arc = lengths_to_offsets(np.bincount(mark_indices))
        return cls(
            code_points,
            mark_offsets,
            first_mark,
            first_arc,
            *(column[order] for column in columns)
        )


def _arcs(
    chars: np.ndarray,
    lengths: np.ndarray,
    has_whitespace: np.ndarray,
    first_mark: np.ndarray,
) -> list[tuple]:
    """Build arc groups as `(mark indices, letters, copies, costs, literal)`. Gaps are 0 in `chars`."""
    is_letter = code_points_to_symbols(chars) != EDGE
    is_gap = chars == 0
    letters = np.flatnonzero(is_letter)
    gaps = np.flatnonzero(is_gap)
    symbols = np.flatnonzero(~is_letter & ~is_gap)
    span_indices = offsets_to_row_indices(first_mark)[symbols]
    cumulative_letters = lengths_to_offsets(is_letter)
    has_letter_before = (
        cumulative_letters[symbols] > cumulative_letters[first_mark[span_indices]]
    )
    has_letter_after = (
        cumulative_letters[symbols] < cumulative_letters[first_mark[span_indices + 1]]
    )

    # Flag the marks preceded by a word boundary, then use that to find single-character words.
    is_boundary = np.append(is_gap | np.roll(is_gap, 1), True)
    is_boundary[first_mark] = True
    is_single_char = is_boundary[:-1] & is_boundary[1:] & (lengths == 1)
    is_spaced_out = is_single_char[gaps - 1] & is_single_char[gaps + 1]
    split_costs = np.where(has_whitespace[gaps], _SPLIT_BY_BLANK, _SPLIT_BY_SIGN)

    short_runs = letters[lengths[letters] <= MAX_REPEATS]
    doubled = letters[lengths[letters] == 2]
    elongated = letters[lengths[letters] > 2]
    skeleton = np.frombuffer(SKELETON_TABLE, np.uint8).take(chars, mode="clip")
    is_homoglyph_repeat = (
        (skeleton == np.roll(skeleton, 1))
        & ~is_boundary[:-1]
        & ~(is_letter & np.roll(is_letter, 1))
    )
    arcs = [
        (short_runs, chars[short_runs], lengths[short_runs], 0.0, True),
        (
            symbols,
            chars[symbols],
            1,
            np.where(has_letter_before & has_letter_after, _INNER_SIGN, _OUTER_SIGN),
            True,
        ),
        (gaps, 0, 1, 0.0, True),
        (gaps, 0, 0, np.where(is_spaced_out, _SPACED_OUT, split_costs), False),
        (
            symbols[
                (chars[symbols] == ord("*")) & has_letter_before & has_letter_after
            ],
            0,
            0,
            _SPACED_OUT,
            False,
        ),
        (np.flatnonzero(is_homoglyph_repeat), 0, 0, _STRETCHED, False),
        (doubled, chars[doubled], 1, _DOUBLED, False),
        *(
            (elongated, chars[elongated], copies, _STRETCHED, False)
            for copies in (1, 2)
        ),
    ]
    # Skip homoglyph substitution in spans with no letters, which are numbers or decoration.
    symbols = symbols[has_letter_before | has_letter_after]
    for homoglyph, replacements in HOMOGLYPHS.items():
        matches = symbols[chars[symbols] == ord(homoglyph)]
        repeated_matches = matches[lengths[matches] > 1]
        cost = _LOOKALIKE + np.log(len(replacements))
        for letter in map(ord, replacements):
            arcs.append(
                (matches, letter, 1, cost + _STRETCHED * (lengths[matches] > 1), False)
            )
            arcs.append(
                (
                    repeated_matches,
                    letter,
                    2,
                    cost + _STRETCHED * (lengths[repeated_matches] > 2),
                    False,
                )
            )
    return arcs
