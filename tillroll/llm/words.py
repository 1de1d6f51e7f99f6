"""Vectorized word splitting and n-gram hashing over Arrow string buffers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

WHITESPACE = b" \t\n\v\f\r"
DIGITS = b"0123456789"
# Bytes from 128 up belong to non-ASCII characters, which are treated as letters.
LETTERS = bytes(code for code in range(256) if code >= 128 or bytes([code]).isalpha())
NON_WHITESPACE = bytes(code for code in range(256) if code not in WHITESPACE)

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a translation table from each byte to the 1-based index of its first class, or 0."""
    return bytes(
        next(
            (
                class_id
                for class_id, members in enumerate(classes, 1)
                if code in members
            ),
            0,
        )
        for code in range(256)
    )


NON_WHITESPACE_CLASSES = build_byte_class_table(NON_WHITESPACE)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and per-string offsets of a string column without nulls."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_binary_array(rows: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the rows between each pair of consecutive offsets into one binary value."""
    row_bytes = rows.itemsize * int(np.prod(rows.shape[1:]))
    return to_string_array(rows.ravel().view(np.uint8), offsets * row_bytes).view(
        pa.binary()
    )


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the parts between each pair of consecutive offsets."""
    data, byte_offsets = to_byte_buffer(parts)
    return to_binary_array(data, byte_offsets[offsets])


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and per-string offsets of a string column without nulls."""
    code_points = np.frombuffer(
        str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), "<i4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from code points and offsets; the inverse of `to_code_points`."""
    data = np.frombuffer(str(code_points.astype("<i4"), "utf-32-le").encode(), np.uint8)
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    return to_string_array(data, lengths_to_offsets(widths)[offsets])


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Extract the strings in sorted, non-overlapping byte ranges."""
    boundaries = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return to_string_array(data, boundaries).take(np.arange(0, 2 * len(starts), 2))


def replace_byte_ranges(
    texts: pa.StringArray,
    starts: np.ndarray,
    ends: np.ndarray,
    replacements: pa.StringArray,
) -> pa.StringArray:
    """Replace sorted, non-empty byte ranges, given as offsets into the concatenated texts."""
    if not len(starts):
        return texts
    data, offsets = to_byte_buffer(texts)
    boundaries = np.sort(np.concatenate([offsets, starts, ends]))
    boundaries = boundaries[run_starts(boundaries)]
    replace_mask = np.zeros(len(boundaries) - 1, bool)
    replace_mask[np.searchsorted(boundaries, starts)] = True
    parts = pc.replace_with_mask(
        to_string_array(data, boundaries), pa.array(replace_mask), replacements
    )
    new_data, new_boundaries = to_byte_buffer(parts)
    return to_string_array(
        new_data, new_boundaries[np.searchsorted(boundaries, offsets)]
    )


def replace_non_ascii_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Replace each non-ASCII character that is not a letter, mark or digit with a space."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = first * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in 8-byte blocks, using XXH64 for long ranges."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (lengths + (seed << 32)).view(np.uint64)
    hashes = combine_hashes(
        hashes, uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, 64, 8):
        remaining = lengths[pending] - offset
        block = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = combine_hashes(hashes[pending], block)
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh64_intdigest(data[starts[i] : ends[i]], seed) for i in pending
    ]
    return hashes


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash each string with the same function as `Words.hashes`."""
    data, offsets = to_byte_buffer(values)
    return _hash_ranges(data, offsets[:-1], offsets[1:], 0)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of `length` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans of a text column, indexed across all rows. Text `t` starts at word `first[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.StringArray, class_table: bytes = NON_WHITESPACE_CLASSES
    ) -> "Words":
        """Split texts into maximal runs of one non-zero byte class; see `build_byte_class_table`."""
        data, offsets = to_byte_buffer(texts)
        return cls.of_kinds(
            data,
            offsets,
            np.frombuffer(data.tobytes().translate(class_table), np.uint8),
        )

    @classmethod
    def of_kinds(
        cls, data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
    ) -> "Words":
        """Split a byte buffer as `of` does, using a precomputed class for each byte."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data, starts, boundaries[word_runs + 1], np.searchsorted(starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def spellings(self) -> pa.StringArray:
        """Return each word as a string."""
        return extract_substrings(self.data, self.starts, self.ends)

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.spellings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def map_distinct(
        self, func: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        """Apply `func` to the distinct words, then concatenate the words' result lists per text."""
        distinct, indices = self.vocabulary()
        per_word = func(distinct).take(indices)
        return to_list_array(per_word.values, per_word.offsets.to_numpy()[self.first])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_ranges(self.data, self.starts, self.ends, seed)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def joined(self) -> "Words":
        """Copy the words into a new buffer, with exactly one space after each."""
        lengths = self.ends - self.starts
        offsets = lengths_to_offsets(lengths + 1)
        data, _ = to_byte_buffer(pc.binary_join_element_wise(self.spellings(), "", " "))
        return Words(data, offsets[:-1], offsets[1:] - 1, self.first)
