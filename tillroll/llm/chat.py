"""Vectorized formatting of chat transcripts for fine-tuning.

Each turn has five segments: opening marker, role, separator, text and closing marker. Their lengths
give cumulative offsets, and each column of segments is scattered into one preallocated buffer.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    chunk_batches,
    as_id_column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    as_text_column,
)
from tillroll.llm.words import to_byte_buffer, to_string_array

# Markers of widely used chat formats, which a tokenizer may turn into special tokens.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|endoftext|>",
)

# Estimated per-turn overhead of the role and markers, used when sizing parts.
_TURN_BYTES = 50
_TRANSCRIPTS_SCHEMA = """conv_id long, section long, part long, n_turns long, text string,
    loss_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles whose text contributes to the training loss.

    Within roles and texts, `escape` is doubled and also inserted after the first character of each
    marker and control string. Escaped content never contains them, and escaping is reversible.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    controls: Sequence[str] = CONTROL_STRINGS
    escape: str = "␛"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(s) < 2 or self.escape in s for s in self._reserved()
        ):
            raise ValueError(
                "the escape is one character, and markers are longer and without it"
            )
        markers = self._reserved()[:3]
        if any(
            b.startswith(a[i:])
            for a in markers
            for b in markers
            for i in range(1, len(a))
        ):
            raise ValueError(
                "no marker may end as a marker begins, or a text could complete it"
            )

    def _reserved(self) -> list[str]:
        return [self.opening, self.separator, self.closing, *self.controls]

    def escaped(self, values: pa.StringArray) -> pa.StringArray:
        """Escape all markers and control strings in `values`."""
        values = pc.replace_substring(values, self.escape, 2 * self.escape)
        for control in self._reserved():
            escaped_control = control[0] + self.escape + control[1:]
            # A single pass misses every other occurrence when matches overlap.
            while pc.any(pc.match_substring(values, control)).as_py():
                values = pc.replace_substring(values, control, escaped_control)
        return values

    def unescaped(self, value: str) -> str:
        """Restore the original value of an escaped string."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", value)

    def turns(self, transcript: str) -> Iterator[tuple[str, str]]:
        """Parse a transcript and yield the unescaped role and text of each turn."""
        for turn in transcript.split(self.closing)[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescaped(role), self.unescaped(text)


def _assemble_transcripts(
    turns: pa.RecordBatch, start_indices: np.ndarray, template: ChatTemplate
) -> dict:
    """Build one transcript per start index, with loss spans as code point offsets."""
    columns = [
        pa.repeat(template.opening, len(turns)),
        template.escaped(turns["role"]),
        pa.repeat(template.separator, len(turns)),
        template.escaped(turns["text"]),
        pa.repeat(template.closing, len(turns)),
    ]
    num_segments = len(columns)
    turn_offsets = np.append(start_indices, len(turns))
    byte_lengths = np.column_stack([pc.binary_length(column) for column in columns])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for i, column in enumerate(columns):
        buffer[concat_ranges(byte_offsets[i:-1:num_segments], byte_lengths[:, i])] = (
            to_byte_buffer(column)[0]
        )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(c) for c in columns]).ravel()
    )
    transcript_starts = np.repeat(
        char_offsets[start_indices * num_segments], np.diff(turn_offsets)
    )
    loss_mask = pc.is_in(turns["role"], pa.array(template.trained_roles, pa.string()))
    loss_mask = loss_mask.to_numpy(zero_copy_only=False)
    spans = [
        (char_offsets[segment::num_segments] - transcript_starts)[loss_mask]
        for segment in (3, 4)
    ]
    return {
        "n_turns": np.diff(turn_offsets),
        "text": to_string_array(buffer, byte_offsets[turn_offsets * num_segments]),
        "loss_spans": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]),
            lengths_to_offsets(loss_mask)[turn_offsets],
        ),
    }


def _format_batches(
    batches: Batches, template: ChatTemplate, part_bytes: int
) -> Batches:
    """Format sorted turns, buffering each chunk's last part since it may continue in the next."""

    def build_batch(
        turns: pa.RecordBatch, starts: np.ndarray, parts: np.ndarray
    ) -> pa.RecordBatch:
        keys = {name: turns[name].take(starts) for name in ("conv_id", "section")}
        return pa.record_batch(
            keys | {"part": parts} | _assemble_transcripts(turns, starts, template)
        )

    pending_turns, pending_offset = None, 0
    for chunk in chunk_batches(batches):
        turns = (
            chunk
            if pending_turns is None
            else pa.concat_batches([pending_turns, chunk])
        )
        section = turns["group"].dictionary_encode().indices.to_numpy()
        offsets = lengths_to_offsets(
            pc.binary_length(turns["text"]).to_numpy() + _TURN_BYTES
        )[:-1]
        section_offsets = (
            offsets
            - offsets[run_starts(section)][section]
            + np.where(section == 0, pending_offset, 0)
        )
        starts = run_starts(section, section_offsets // part_bytes)
        if len(starts) > 1:
            yield build_batch(
                turns[: starts[-1]],
                starts[:-1],
                section_offsets[starts[:-1]] // part_bytes,
            )
        pending_turns = turns[starts[-1] :]
        pending_offset = section_offsets[starts[-1]]
    if pending_turns is not None:
        yield build_batch(
            pending_turns, np.array([0]), np.array([pending_offset // part_bytes])
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    part_bytes: int = 1 << 23,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Format each conversation as `text`, with the code point ranges to train on in `loss_spans`.

    Rows also have `conv_id`, `section`, `part` and `n_turns`. A typical conversation is one row.
    Longer ones are partitioned into sections of `section_turns` turn numbers, which are split at
    turn boundaries into parts of about `part_bytes`. Concatenating the rows ordered by `section`
    and `part` (nulls last) gives the full transcript.

    Turns are sorted by turn number (nulls last), then role and text. Null roles and texts become
    empty strings, duplicate rows are kept, and null ids form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    turn_number = as_id_column(turn_column, "turn")
    turns_df = turns.select(
        as_id_column(id_column, "conv_id"),
        turn_number,
        as_text_column(role_column).alias("role"),
        as_text_column(text_column),
    ).withColumn("section", F.floor(F.col("turn") / section_turns))
    partition_keys = ["conv_id", "section"]
    sorted_df = turns_df.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "turn", "role", "text"
    )
    keyed_df = sorted_df.withColumn("group", F.to_json(F.struct(*partition_keys))).drop(
        "turn"
    )
    format_partition = partial(
        _format_batches, template=template, part_bytes=part_bytes
    )
    return keyed_df.mapInArrow(format_partition, _TRANSCRIPTS_SCHEMA)
