r"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

Word boundaries match the published pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are found by comparing adjacent characters, so there is no backtracking or limit on run length.
A tokenizer with a normalizer or a different pattern uses its own pipeline instead.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, normalizers

from tillroll.llm.batches import lengths_to_offsets
from tillroll.llm.words import Words, to_code_points, to_byte_buffer, to_string_array

# Suffixes that the pattern keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The pattern's character classes, keyed by a representative character.
_CHAR_CLASS_PATTERNS = {
    "!": r"[^\s\p{L}\p{N}]",
    "a": r"\p{L}",
    "0": r"\p{N}",
    " ": r"\s",
}
# Bytes that a byte-level tokenizer maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 0x100)
)


def decode_byte_level(encoded: str) -> bytes:
    """Decode a byte-level tokenizer string to raw bytes, one per character."""
    return encoded.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each character using `tokenizers`, since classes vary between Unicode versions."""
    distinct = np.union1d(np.arange(128), code_points[code_points >= 128])
    chars = "".join(map(chr, distinct))
    for representative, pattern in _CHAR_CLASS_PATTERNS.items():
        chars = normalizers.Replace(Regex(pattern), representative).normalize_str(chars)
    classes = np.zeros(distinct[-1] + 1, np.uint8)
    classes[distinct] = list(chars.encode())
    return classes.take(code_points)


def _word_start_mask(texts: pa.StringArray) -> np.ndarray:
    """Return a boolean mask of the characters that start a word."""
    code_points, offsets = to_code_points(texts)
    classes = _classify_code_points(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins the word.
    is_last_whitespace = (classes == ord(" ")) & is_start[1:] & ~is_text_boundary[1:]
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


def _find_matches(
    data: np.ndarray, offsets: np.ndarray, literals: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest literal matches in each text."""
    spans = []
    if literals:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(literals, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            spans.extend(match.span() for match in pattern.finditer(data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2).T


def split_on_literals(
    texts: pa.StringArray, literals: Collection[bytes]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on the literals, keeping the matches as separate parts.

    Returns the parts and the index of each text's first part.
    """
    data, offsets = to_byte_buffer(texts)
    starts, ends = _find_matches(data, offsets, literals)
    parts = to_string_array(data, np.sort(np.concatenate([offsets, starts, ends])))
    return parts, np.arange(len(offsets)) + 2 * np.searchsorted(starts, offsets)


def split_words(texts: pa.StringArray) -> Words:
    """Split texts into words according to the published pattern, preserving every character."""
    data, offsets = to_byte_buffer(texts)
    is_start = (data & 0xC0) != 0x80
    is_start[is_start.copy()] = _word_start_mask(texts)
    word_offsets = np.append(np.flatnonzero(is_start), len(data))
    return Words(
        data,
        word_offsets[:-1],
        word_offsets[1:],
        np.searchsorted(word_offsets, offsets),
    )


@dataclass(frozen=True)
class TokenizerWordSplitter:
    """Like `split_words`, but runs a tokenizer's normalizer and byte-level pre-tokenizer per text."""

    steps: Tokenizer

    def __call__(self, texts: pa.StringArray) -> Words:
        normalizer = self.steps.normalizer
        pre_tokenizer = self.steps.pre_tokenizer
        words, first_word = [], [0]
        for text in texts.to_pylist():
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            if normalized:
                words.extend(
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
            first_word.append(len(words))
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        data = np.frombuffer(decode_byte_level("".join(words)), np.uint8)
        return Words(data, word_offsets[:-1], word_offsets[1:], np.array(first_word))
