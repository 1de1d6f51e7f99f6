"""A SentencePiece tokenizer wrapper that exposes the bytes of each token."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillroll.llm.words import Words, to_byte_buffer

DEFAULT_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"


def _split_words(texts: pa.StringArray) -> Words:
    """Split texts on the first space of each run, dropping it because the model adds it back."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_space = data == ord(" ")
    is_separator = (
        is_space & ~np.roll(is_space, 1) & ~is_boundary[:-1] & ~is_boundary[1:]
    )
    return Words.of_kinds(data, offsets, ~is_separator)


@dataclass(frozen=True)
class SentencePieces:
    """A SentencePiece model that prepends a space to each text, with the bytes of each token id."""

    processor: SentencePieceProcessor
    spellings: pa.BinaryArray

    @classmethod
    def load(cls, path: str | None = None) -> "SentencePieces":
        """Load a model file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        processor = SentencePieceProcessor(model_file=path)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARKER, " ").encode()

        token_bytes = pa.array(
            map(id_to_bytes, range(processor.get_piece_size())), pa.binary()
        )
        if pc.any(pc.match_substring_regex(token_bytes, "[^ ] ")).as_py():
            raise ValueError("not supported: pieces that reach into a second word")
        return cls(processor, token_bytes)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode texts to token ids. No piece spans two words, so each distinct word is encoded once."""

        def encode_words(words: pa.StringArray) -> pa.ListArray:
            ids = self.processor.encode(words.to_pylist(), num_threads=1)
            return pa.array(ids, pa.list_(pa.int32()))

        normalised_texts = pc.replace_substring(texts, _SPACE_MARKER, " ")
        return _split_words(normalised_texts).map_distinct(encode_words)
