"""Byte-level BPE encoding and decoding that produces the same ids as the `tokenizers` library.

Each distinct word in a chunk of texts is encoded once, speculatively: greedy longest match proposes
its tokens, every adjacent pair is checked for compatibility, and only words that fail the check
fall back to applying the merge rules one by one. Neither encoding nor decoding needs a shuffle, and
the vocabulary is shipped in the task closure.
"""

import json
import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.functions.columns import as_column
from tillroll.llm.batches import (
    add_columns,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_by_weight,
)
from tillroll.llm.byte_pairs import NONE, WORD_END, Merges, Trie
from tillroll.llm.word_splitting import (
    TokenizerWordSplitter,
    decode_byte_level,
    split_on_literals,
    split_words,
)
from tillroll.llm.words import Words, concat_by_offsets, to_byte_buffer

DEFAULT_FILE = "byte_bpe_50k.json"

_IDS_PER_BATCH = 1 << 20


def _get_pre_tokenizers(config: dict) -> list[dict]:
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _require_byte_level(config: dict) -> None:
    """Raise ValueError for settings under which `tokenizers` would produce different ids."""
    model = config["model"]
    step_types = [step["type"] for step in _get_pre_tokenizers(config)]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    added_token_options = ["single_word", "lstrip", "rstrip"]
    if config["normalizer"]:
        added_token_options.append("normalized")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a pre-tokenizer that does not end in ByteLevel": step_types[-1:]
        != ["ByteLevel"],
        **{name: model.get(name) for name in model_options},
        **{
            name: any(token[name] for token in config["added_tokens"])
            for name in added_token_options
        },
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(f"not supported: {', '.join(violations)}")


def _build_splitter(config: dict) -> Callable[[pa.StringArray], Words]:
    *earlier_steps, last_step = _get_pre_tokenizers(config)
    uses_default_pattern = (
        not earlier_steps
        and last_step.get("use_regex", True)
        and not last_step["add_prefix_space"]
    )
    if uses_default_pattern and not config["normalizer"]:
        return split_words
    steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
    empty_model = {"type": "BPE", "vocab": {}, "merges": []}
    return TokenizerWordSplitter(
        Tokenizer.from_str(json.dumps(steps | {"model": empty_model}))
    )


def _entry_to_symbols(entry: str, suffix: str) -> tuple[int, ...]:
    """Convert a vocabulary entry to bytes, adding `WORD_END` to the last if it ends a word."""
    stem = entry.removesuffix(suffix) or entry
    *leading, last = decode_byte_level(stem)
    return (*leading, last + WORD_END * (stem != entry))


def _symbols_to_bytes(symbols: tuple[int, ...]) -> bytes:
    return bytes(symbol % WORD_END for symbol in symbols) + b" " * (
        symbols[-1] >= WORD_END
    )


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE tokenizer: the bytes of each token, merge rules, special tokens and word splitter."""

    spellings: pa.BinaryArray
    merges: Merges
    trie: Trie
    special_ids: Mapping[bytes, int]
    split: Callable[[pa.StringArray], Words]
    marks_word_ends: bool

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairEncoding":
        """Load a `tokenizers` JSON file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`.

        Normalizers and custom split patterns are supported, but take several times more time and
        memory. An end-of-word suffix is also supported and decodes to a space.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
        ) as file:
            config = json.load(file)
        _require_byte_level(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        symbols_to_id = {
            _entry_to_symbols(entry, suffix): i
            for entry, i in vocab.items()
            if i not in special_bytes
        }
        id_to_bytes = {
            i: _symbols_to_bytes(symbols) for symbols, i in symbols_to_id.items()
        } | special_bytes
        spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        alphabet = range(2 * WORD_END if suffix else WORD_END)
        merges = Merges.of(
            np.array([symbols_to_id[(symbol,)] for symbol in alphabet], np.int32),
            np.array(rules, np.int32).reshape(-1, 3),
            len(spellings),
        )
        # An entry that does not encode to itself is unreachable, so the trie must not propose it.
        offsets = lengths_to_offsets(list(map(len, symbols_to_id)))
        encoded = merges.apply(
            np.fromiter(chain.from_iterable(symbols_to_id), np.uint16), offsets
        )
        first_token_ids = dict(zip(symbols_to_id, encoded[offsets[:-1]].tolist()))
        trie = Trie.of(
            {
                symbols: i
                for symbols, i in symbols_to_id.items()
                if first_token_ids[symbols] == i
            }
        )
        special_ids = {token_bytes: i for i, token_bytes in special_bytes.items()}
        return cls(
            spellings, merges, trie, special_ids, _build_splitter(config), bool(suffix)
        )

    def speculate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the proposed token ids by start offset and the indices of mis-encoded words."""
        ids_by_offset = self.trie.propose(data, offsets)
        starts = np.flatnonzero(ids_by_offset != NONE)
        tokens = ids_by_offset[starts]
        word_indices = offsets_to_row_indices(offsets)[starts]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_compatible = self.merges.compatible(
            tokens[pair_starts], tokens[pair_starts + 1]
        )
        return ids_by_offset, np.flatnonzero(
            np.bincount(word_indices[pair_starts[~is_compatible]])
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        if self.marks_word_ends:
            data = data.astype(np.uint16)
            data[offsets[1:] - 1] += WORD_END
        ids_by_offset, failed_words = self.speculate(data, offsets)
        lengths = np.diff(offsets)[failed_words]
        fallback_positions = concat_ranges(offsets[failed_words], lengths)
        ids_by_offset[fallback_positions] = self.merges.apply_in_pieces(
            data[fallback_positions], lengths_to_offsets(lengths)
        )
        starts = np.flatnonzero(ids_by_offset != NONE)
        return to_list_array(ids_by_offset[starts], np.searchsorted(starts, offsets))

    def encode(
        self, texts: pa.StringArray, special_tokens: bool = False
    ) -> pa.ListArray:
        """Encode each text to ids, recognizing special tokens only if `special_tokens` is set."""
        allowed_special = self.special_ids if special_tokens else {}
        parts, part_offsets = split_on_literals(texts, allowed_special)
        ids = self.split(parts).map_distinct(self._encode_words)
        if len(parts) > len(texts):
            special_indices = pc.index_in(
                parts, pa.array(list(allowed_special), pa.string())
            )
            special_encodings = pa.array(
                [[token_id] for token_id in allowed_special.values()], ids.type
            )
            ids = pc.coalesce(special_encodings.take(special_indices), ids)
        return to_list_array(ids.values, ids.offsets.to_numpy()[part_offsets])

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        texts = []
        counts = pc.list_value_length(encoded).fill_null(0).to_numpy()
        for rows in split_by_weight(counts, _IDS_PER_BATCH):
            ids = encoded[rows].flatten().fill_null(NONE).to_numpy()
            is_known = (ids >= 0) & (ids < len(self.spellings))
            token_bytes = self.spellings.take(ids[is_known].astype(np.int32))
            text_bytes = concat_by_offsets(
                token_bytes,
                lengths_to_offsets(is_known)[lengths_to_offsets(counts[rows])],
            )
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in text_bytes.to_pylist()]
                )
            )
        return pa.chunked_array(texts, pa.string()).combine_chunks()


def encode_texts(
    docs: DataFrame,
    encoding: BytePairEncoding,
    special_tokens: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add an `ids` column with each text's token ids, without extra tokens, truncation or padding.

    Special token strings in a text are encoded as those tokens unless `special_tokens` is False.
    Null and empty texts give an empty list. All rows are preserved, including duplicates, and empty
    input gives empty output. An existing `ids` column is replaced. Long texts are encoded in full,
    using about 40x their size in memory, as are words of any length, such as gene sequences.
    """

    def encode(texts: pa.StringArray) -> list[pa.ListArray]:
        return [encoding.encode(texts, special_tokens)]

    return add_columns(docs, text_column, lambda: encode, "ids array<int>")


def decode_ids(
    encoded_df: DataFrame, encoding: BytePairEncoding, ids_column: str = "ids"
) -> DataFrame:
    """Add a `decoded` column with the text of each row's ids, including special tokens.

    A null or empty list gives an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. All rows are preserved, and an existing `decoded` column is replaced.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return encoding.decode(ids)

    return encoded_df.withColumn("decoded", decode(as_column(ids_column)))


def round_trip(
    docs: DataFrame, encoding: BytePairEncoding, text_column: str = "text"
) -> DataFrame:
    """Run `encode_texts` then `decode_ids` in one Python worker to check a corpus for data loss."""

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        ids = encoding.encode(texts, special_tokens=True)
        return [ids, encoding.decode(ids)]

    return add_columns(
        docs, text_column, lambda: encode_and_decode, "ids array<int>, decoded string"
    )
