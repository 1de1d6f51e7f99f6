"""A byte-level BPE tokenizer loaded from a public rank file."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The published pre-tokenisation regex for these vocabularies, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex backtracks over whitespace, and a run of about a million characters overflows its stack.
_MAX_WHITESPACE_RUN = 1 << 16


def _split_long_whitespace_runs(text: str) -> Iterator[str]:
    """Split a text only within whitespace runs that are too long for the regex."""
    runs = (
        re.finditer(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN},}}", text)
        if len(text) > _MAX_WHITESPACE_RUN
        else ()
    )
    split_points = (
        pos for run in runs for pos in range(*run.span(), _MAX_WHITESPACE_RUN)[1:]
    )
    return (text[start:end] for start, end in pairwise([0, *split_points, len(text)]))


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose rank file is serialised with the tasks, so executors need no local copy."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to `DEFAULT_FILE` in the TOKENIZER_DIR directory."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
        ) as file:
            return cls(file.read())

    def encoding(self) -> tiktoken.Encoding:
        """Build an encoding with no special tokens, so their strings encode as ordinary text."""
        pairs = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @property
    def end_id(self) -> int:
        """The first id not in the vocabulary, used as the end-of-document and padding token."""
        return len(self.rank_file.splitlines())

    def encoder(self) -> Callable[[pa.StringArray], list[np.ndarray]]:
        """Return a function that encodes texts and appends `end_id` to each, for use in a task."""
        encode = self.encoding().encode_ordinary
        suffix = [self.end_id]
        dtype = np.min_scalar_type(self.end_id)

        def encode_text(text: str) -> np.ndarray:
            parts = [*map(encode, _split_long_whitespace_runs(text)), suffix]
            return np.concatenate([np.array(token_ids, dtype) for token_ids in parts])

        return lambda texts: list(map(encode_text, texts.to_pylist()))
