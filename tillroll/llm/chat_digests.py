"""Digests of formatted conversations, computed by parsing their transcripts.

Matching digests verify that no content was lost or altered by formatting or a later copy.
"""

import hashlib
from collections.abc import Iterable
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillroll.llm.batches import Batches, chunk_batches
from tillroll.llm.chat import ChatTemplate

_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long"""


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescaped(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_batches(
    batches: Batches, template: ChatTemplate, schema: pa.Schema
) -> Batches:
    parts = (part for chunk in chunk_batches(batches) for part in chunk.to_pylist())
    conversations = groupby(parts, lambda part: part["conv_id"])
    rows = (
        {"conv_id": conv_id} | _digest_conversation(conv_parts, template)
        for conv_id, conv_parts in conversations
    )
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def compute_transcript_digests(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and two SHA-256 digests for each conversation from `format_conversations`.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256`
    covers the unescaped text in the loss spans. SHA-256 must be computed sequentially, so all parts
    of a conversation stream through a single task, which holds one chunk in memory at a time.
    """
    sorted_df = transcripts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    schema = to_arrow_schema(DataType.fromDDL(_DIGESTS_SCHEMA))
    return sorted_df.mapInArrow(
        partial(_digest_batches, template=template, schema=schema), _DIGESTS_SCHEMA
    )
