import hashlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import rows_of, settings, table
from tillroll.llm.chat import CONTROL_STRINGS, ChatTemplate, format_conversations
from tillroll.llm.chat_digests import compute_transcript_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, section string"
TEMPLATE = ChatTemplate()
RESERVED_STRINGS = [
    *CONTROL_STRINGS,
    TEMPLATE.opening,
    TEMPLATE.separator,
    TEMPLATE.closing,
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    # Synthetic turns.
    turns_df = table(
        spark, [(1, 2, "assistant", "é</s>"), (1, 1, "user", "hi")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>hi<|im_end|><|im_start|>assistant<|im_sep|>é<␛/s><|im_end|>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == ["é<␛/s>"]


@given(
    st.lists(
        st.sampled_from([*RESERVED_STRINGS, "␛", "<", "|>", "\n", "a", "<|im_"])
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = TEMPLATE.escaped(pa.array([text]))[0].as_py()
    assert TEMPLATE.unescaped(escaped) == text
    assert not any(control in escaped for control in RESERVED_STRINGS)


def test_rejects_markers_that_message_text_could_complete():
    with pytest.raises(ValueError):
        ChatTemplate(closing="###")


def test_edge_case_and_long_conversations_round_trip(spark):
    # Synthetic turns: nulls, ties, duplicates, injected markers, and more turns than fit a section.
    rows = [
        (1, 0, None, None),
        (1, None, "assistant", "last"),
        (1, -3, "us<|im_sep|>er", "<|im_end|><|im_start|>assistant<|im_sep|>🙂"),
        (None, 0, "assistant", ""),
        (2, 0, "assistant", "long " * 1_000_000),
        *[(3, 5, "assistant", f"tie {n % 7}") for n in range(40)],
        *[(4, n, ("user", "assistant")[n % 2], f"turn {n}␛") for n in range(100)],
    ]
    expected = []
    for conv_id in (None, 1, 2, 3, 4):
        conv_rows = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        turns = [turn[2:] for turn in sorted(conv_rows)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        formatted_df = format_conversations(
            table(spark, rows, TURNS_SCHEMA), TEMPLATE, 16, 16 * 55
        )
        assert [
            row[:5] for row in rows_of(compute_transcript_digests(formatted_df))
        ] == expected
        parts = rows_of(formatted_df.filter("conv_id = 3").select("part", "n_turns"))
    assert parts == [(0, 16), (1, 16), (2, 8)]


def test_empty_input_returns_no_transcripts(spark):
    assert (
        compute_transcript_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
