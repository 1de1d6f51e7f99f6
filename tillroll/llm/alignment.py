"""Align the tokens that two tokenizers produce for the same texts, for use in distillation.

Both token sequences decode to the same bytes, so every token is a byte range. Two tokens overlap
if and only if one starts inside the other. An as-of join keyed by document finds the token on the
other side that contains each start offset, and joining in both directions gives all overlaps. A
link is a pair of overlapping tokens with the same end offset. Each link ends a group of tokens
that decode to the same bytes on both sides.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    add_columns,
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    split_by_weight,
)
from tillroll.llm.words import concat_by_offsets, to_byte_buffer

_ALIGNMENT_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_overlaps": "array<int>",
    "b_overlaps": "array<int>",
    "a_group_ends": "array<int>",
    "b_group_ends": "array<int>",
    "links": "array<long>",
    "groups": "string",
}
# Use smaller chunks than the default because an alignment is nearly 20x the size of its text.
_CHUNK_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 17
_LINKS_PER_BATCH = 1 << 21


class Encoding(Protocol):
    """The tokenizer interface required for alignment."""

    spellings: pa.BinaryArray

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text, which are indices into `spellings`."""


@dataclass(frozen=True)
class AlignmentSide:
    """A tokenizer and the prefix added to each text so both sides decode to the same bytes."""

    encoding: Encoding
    prefix: str = ""

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Return the token ids of each text and the bytes they decode to."""
        ids = self.encoding.encode(pc.binary_join_element_wise(self.prefix, texts, ""))
        token_bytes = self.encoding.spellings.take(ids.flatten())
        return ids, concat_by_offsets(
            token_bytes, lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        )


@dataclass(frozen=True)
class _Tokens:
    """One side's flattened tokens for a batch of texts. Text `t` starts at token `first[t]`."""

    ids: np.ndarray
    first: np.ndarray
    ends: np.ndarray
    starts: pd.DataFrame

    @classmethod
    def of(cls, encoded: pa.ListArray, token_lengths: np.ndarray) -> "_Tokens":
        ids, doc_indices = flatten_list_column(encoded)
        text_offsets = lengths_to_offsets(pc.list_value_length(encoded).to_numpy())
        byte_offsets = lengths_to_offsets(token_lengths.take(ids))
        starts = {"document": doc_indices, "start": byte_offsets[:-1]}
        return cls(
            ids, text_offsets, byte_offsets[1:], pd.DataFrame(starts, copy=False)
        )

    def covering(self, other: "_Tokens") -> np.ndarray:
        """For each token in `other`, return the index of this side's token containing its start."""
        indexed_starts = pd.DataFrame(
            {**self.starts, "token": np.arange(len(self.ids))}, copy=False
        )
        return pd.merge_asof(other.starts, indexed_starts, on="start", by="document")[
            "token"
        ].to_numpy()

    def per_text(self, token_indices: np.ndarray, base: int = 0) -> pa.ListArray:
        """Split sorted token indices into one list per text, numbering its tokens from `base`."""
        offsets = np.searchsorted(token_indices, self.first)
        local_indices = token_indices - np.repeat(
            self.first[:-1] - base, np.diff(offsets)
        )
        return to_list_array(local_indices.astype(np.int32), offsets)


def _find_overlaps(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted index pairs of tokens that share a byte.

    Tokens with the same start offset match in both directions, so the pairs are deduplicated.
    """
    from_a = np.arange(len(a.ids)) << 32 | b.covering(a)
    from_b = a.covering(b) << 32 | np.arange(len(b.ids))
    pairs = np.sort(np.concatenate([from_a, from_b]), kind="stable")
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_id_labels(vocab_size: int) -> pa.StringArray:
    """Build three labels per id, ending in the id (`,`), side (`|`) and group (`;`) delimiters."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in ",|;"
        ]
    )


def _format_groups(
    a: _Tokens,
    b: _Tokens,
    a_last: np.ndarray,
    b_last: np.ndarray,
    labels: pa.StringArray,
) -> pa.StringArray:
    """Format each text's groups as `a1,a2|b1;a3|b2,b3`, given each group's last token indices."""
    sizes = np.column_stack(
        [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_last)), sizes)
    label_indices = np.empty(len(is_a), np.int32)
    label_indices[np.flatnonzero(is_a)], label_indices[np.flatnonzero(~is_a)] = (
        3 * a.ids,
        3 * b.ids,
    )
    label_indices[np.cumsum(sizes) - 1] += np.tile(np.int32([1, 2]), len(a_last))
    formatted = concat_by_offsets(labels.take(label_indices), a.first + b.first)
    return pc.ascii_rtrim(formatted.view(pa.string()), ";")


def _align(a: _Tokens, b: _Tokens, labels: pa.StringArray) -> dict[str, pa.Array]:
    a_indices, b_indices = _find_overlaps(a, b)
    is_link = a.ends[a_indices] == b.ends[b_indices]
    a_last = a_indices[is_link]
    b_last = b_indices[is_link]
    links = a.ids[a_last].astype(np.int64) << 32 | b.ids[b_last]
    return {
        "a_ids": to_list_array(a.ids, a.first),
        "b_ids": to_list_array(b.ids, b.first),
        "a_overlaps": a.per_text(a_indices),
        "b_overlaps": b.per_text(b_indices),
        "a_group_ends": a.per_text(a_last, 1),
        "b_group_ends": b.per_text(b_last, 1),
        "links": to_list_array(links, np.searchsorted(a_last, a.first)),
        "groups": _format_groups(a, b, a_last, b_last, labels),
    }


def _align_texts(
    texts: pa.StringArray,
    a: AlignmentSide,
    b: AlignmentSide,
    labels: pa.StringArray,
    columns: Sequence[str] = tuple(_ALIGNMENT_COLUMN_TYPES),
) -> list[pa.Array]:
    expected = pc.binary_join_element_wise(a.prefix or b.prefix, texts, "").cast(
        pa.binary()
    )
    (a_ids, a_bytes), (b_ids, b_bytes) = a.encode(texts), b.encode(texts)
    is_lossless = pc.and_(pc.equal(a_bytes, expected), pc.equal(b_bytes, expected))
    is_alignable = pc.and_(is_lossless, pc.not_equal(texts, ""))
    a_ids, b_ids = (
        pc.if_else(is_alignable, ids, pa.scalar([], ids.type)) for ids in (a_ids, b_ids)
    )
    a_lengths, b_lengths = (
        np.diff(to_byte_buffer(side.encoding.spellings)[1]) for side in (a, b)
    )
    parts = [
        _align(
            _Tokens.of(a_ids[rows], a_lengths),
            _Tokens.of(b_ids[rows], b_lengths),
            labels,
        )
        for rows in split_by_weight(
            pc.list_value_length(a_ids).to_numpy(), _TOKENS_PER_BATCH
        )
    ]
    return [pa.concat_arrays([part[name] for part in parts]) for name in columns]


def align_tokens(
    docs: DataFrame,
    a: AlignmentSide,
    b: AlignmentSide,
    text_column: str = "text",
    columns: Sequence[str] = tuple(_ALIGNMENT_COLUMN_TYPES),
) -> DataFrame:
    """Add both encodings of each full text and their alignment, without a shuffle.

    - `a_ids`, `b_ids`: the token ids. Special token strings are encoded as plain text.
    - `a_overlaps`, `b_overlaps`: parallel arrays of the positions of all overlapping token pairs.
    - `a_group_ends`, `b_group_ends`: the cumulative token count at the end of each group.
    - `links`: the ids of each group's last token on both sides, packed as `a_id * 2^32 + b_id`.
    - `groups`: the token ids of each group as a string, such as `1,2|7;3|8,9`.

    Spark cannot prune the output of a Python worker, so pass only the `columns` you need.

    All added columns are empty if the text is null or empty, or if either side does not decode back
    to the prefix plus the text. All rows are preserved, including duplicates, and empty input gives
    empty output. Input columns with the same names are replaced. A long text needs about 60x its
    size in memory.
    """
    vocab_size = max(len(side.encoding.spellings) for side in (a, b))
    align = partial(
        _align_texts, a=a, b=b, labels=_build_id_labels(vocab_size), columns=columns
    )
    schema = ", ".join(f"{name} {_ALIGNMENT_COLUMN_TYPES[name]}" for name in columns)
    return add_columns(
        docs, text_column, lambda: align, schema, chunk_bytes=_CHUNK_BYTES
    )


def _split_link_batches(links: pa.ListArray) -> list[pa.ListArray]:
    counts = pc.list_value_length(links).fill_null(0).to_numpy()
    return [links[rows] for rows in split_by_weight(counts, _LINKS_PER_BATCH)]


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the link `count` for each (`a_id`, `b_id`) pair, pre-aggregating before the shuffle.

    One of any two linked tokens is a suffix of the other. The number of distinct token string pairs
    is therefore bounded by the total bytes in both vocabularies, regardless of corpus size.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for links in _split_link_batches(batch["links"]):
                yield pa.record_batch(
                    pc.value_counts(links.flatten()).flatten(), ["link", "count"]
                )

    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_partition, "link long, count long"
    )
    id_columns = F.shiftright("link", 32).alias("a_id"), (
        F.col("link") % 2**32
    ).alias("b_id")
    return partial_counts_df.groupBy(*id_columns).agg(F.sum("count").alias("count"))


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace each row's `links` with frequency scores based on the output of `count_links`.

    `count_sum` is the sum of the links' counts. `n_best` is the number of links that are the most
    frequent pair for their `b_id`, including ties. Pairs missing from `counts_df` contribute to
    neither. The counts are collected and shipped in the task closure, since their size is bounded
    by the vocabularies. All rows are preserved, and input columns with these two names are
    replaced.
    """
    counts_pdf = counts_df.toArrow().to_pandas()
    pair_index = pd.Index(counts_pdf["a_id"] * 2**32 + counts_pdf["b_id"])
    is_best = counts_pdf["count"] == counts_pdf.groupby("b_id")["count"].transform(
        "max"
    )
    pair_scores = np.append(is_best, 0), np.append(counts_pdf["count"], 0)

    def sum_scores(links: pa.ListArray) -> list[np.ndarray]:
        positions = pair_index.get_indexer(links.flatten().to_numpy())
        offsets = lengths_to_offsets(
            pc.list_value_length(links).fill_null(0).to_numpy()
        )
        return [
            np.diff(lengths_to_offsets(values[positions])[offsets])
            for values in pair_scores
        ]

    def score_chunk(texts: pa.StringArray, links: pa.ListArray) -> np.ndarray:
        return np.hstack([sum_scores(batch) for batch in _split_link_batches(links)])

    return add_columns(
        aligned_df,
        None,
        lambda: score_chunk,
        "n_best long, count_sum long",
        also=["links"],
    )
