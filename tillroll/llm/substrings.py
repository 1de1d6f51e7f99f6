"""Removal of passages that an earlier document already has, by extending matches from anchors.

1. Anchors are grouped by hash; see `anchors`. An occurrence whose whole context, the words within
   reach of it, hashes like that of an earlier document extends all the way.
2. Where an anchor has several contexts, the words of each distinct one are fetched, and its match
   with all the others is extended word by word to both sides.
3. The ranges of words so found are cut out.

Anchors, whole contexts, and the extensions of an anchor with too many contexts for one task are
compared by a 64-bit hash each. A passage in a third of all documents is combined before it is
shuffled, and no pairs of documents arise.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import quoted
from tillroll.llm.anchors import Anchoring, extend
from tillroll.llm.batches import (
    Batches,
    add_columns,
    flatten_list_column,
    as_id_column,
    map_chunks,
    run_starts,
    unique_column_name,
    as_text_column,
    rebatch_by_key,
)
from tillroll.llm.words import Words, combine_hashes, replace_byte_ranges
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import leaves_only_result, materialise

# An occurrence lies in the text of `doc_id` that has the hash `version`, so ids may repeat.
_TEXT_KEYS = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id long, version long, position long"
# What an occurrence needs, if known: to be compared word by word, or to go with its whole context.
_UNKNOWN, _CONTESTED, _COPIED = range(3)


def _find_anchor_occurrences(chunk: pa.RecordBatch, anchoring: Anchoring) -> dict:
    """The anchors of a chunk that is sorted by id, judged among themselves.

    One occurrence of each goes on to meet those of the other chunks: its `meeting` is the anchor's
    hash. The rest get one of their own.
    """
    chunk = chunk.take(run_starts(*(chunk[name].to_numpy() for name in _TEXT_KEYS)))
    rows, positions, anchors, contexts = anchoring.anchors(
        Words.of(chunk["text"]).joined()
    )
    doc_ids, versions = (chunk[name].to_numpy()[rows] for name in _TEXT_KEYS)
    _, sent, anchor = np.unique(anchors, return_index=True, return_inverse=True)
    _, first, context = np.unique(contexts, return_index=True, return_inverse=True)
    is_copy = doc_ids > doc_ids[first][context]
    has_rival = np.bincount(anchor, ~is_copy)[anchor] > 1
    verdicts = np.select([is_copy, has_rival], [_COPIED, _CONTESTED], _UNKNOWN)
    meetings = combine_hashes(
        doc_ids.view(np.uint64), (positions >> 8).view(np.uint64)
    ).view(np.int64)
    meetings[sent] = anchors[sent]
    place = {"doc_id": doc_ids, "version": versions, "position": positions}
    return place | {"meeting": meetings, "context": contexts, "verdict": verdicts}


def _classify_anchors(occurrences: DataFrame) -> DataFrame:
    """For each text, the positions of the anchors that are `copied` and that are `contested`."""
    meeting = Window.partitionBy("meeting")
    verdict = F.col("verdict")
    first = F.min("doc_id").over(Window.partitionBy("meeting", "context"))
    varies = F.min("context").over(meeting) != F.max("context").over(meeting)
    shared = (
        occurrences.withColumn(
            "copied", (verdict == _COPIED) | (F.col("doc_id") > first)
        )
        .withColumn("has_rival", varies | (F.max(verdict).over(meeting) != _UNKNOWN))
        .filter("copied OR has_rival")
    )
    positions = (
        F.collect_list(F.when(F.col("copied") == copied, F.col("position"))).alias(name)
        for name, copied in (("copied", True), ("contested", False))
    )
    return shared.groupBy(_TEXT_KEYS).agg(F.struct(*positions).alias("found"))


def _extract_contexts(chunk: pa.RecordBatch, anchoring: Anchoring) -> dict:
    positions, rows = flatten_list_column(chunk["contested"])
    place = {name: chunk[name].take(rows) for name in _TEXT_KEYS} | {
        "position": positions
    }
    return place | anchoring.contexts(Words.of(chunk["text"]).joined(), rows, positions)


def _extend_in_tasks(contexts: DataFrame, reach: int) -> DataFrame:
    def extended(batches: Batches) -> Batches:
        for rows in rebatch_by_key(batches, "anchor"):
            left, right = extend(rows, reach)
            matches = [*rows.select([*_TEXT_KEYS, "position"]).columns, left, right]
            yield pa.record_batch(
                matches, [*_TEXT_KEYS, "position", "left", "right"]
            ).filter(left >= 0)

    by_anchor = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(extended, f"{_POSITION_SCHEMA}, left long, right long")


def _extend_by_aggregation(contexts: DataFrame, reach: int) -> DataFrame:
    """The same for anchors that no task can hold: each way to extend one is a group of its own."""
    words = F.split(F.concat("before", "after"), " ")
    lead = F.regexp_count("before", F.lit(" "))
    split = contexts.withColumns({"words": F.explode(F.array(words)), "lead": lead})
    starts = split.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - reach))
    )
    left = (F.col("lead") - F.col("start") + 1).cast("long")
    around = F.xxhash64(F.slice("words", "start", reach)).alias("around")
    ways = materialise(
        starts.select(*_TEXT_KEYS, "position", "anchor", around, left.alias("left"))
    )
    way = ["anchor", "around", "left"]
    ids = ways.groupBy(way).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    later = lookup(ways, ids.filter("first < last"), way, "inner").filter(
        "doc_id > first"
    )
    return later.select(
        *_TEXT_KEYS, "position", "left", (reach - F.col("left")).alias("right")
    )


def _extended(
    contexts: DataFrame, anchoring: Anchoring, max_contexts: int
) -> DataFrame:
    """For each text, the ranges of words that matches reach from its contested anchors."""
    sizes = contexts.groupBy("anchor").count()
    crowded = materialise(sizes.filter(F.col("count") > max_contexts).select("anchor"))
    matches = _extend_in_tasks(
        lookup(contexts, crowded, ["anchor"], "left_anti"), anchoring.reach
    )
    if not crowded.isEmpty():
        too_many = lookup(contexts, crowded, ["anchor"], "left_semi")
        matches = matches.union(_extend_by_aggregation(too_many, anchoring.reach))
    position = F.col("position")
    edges = F.array(
        position - F.col("left"), position + anchoring.length + F.col("right")
    )
    return matches.groupBy(_TEXT_KEYS).agg(
        F.flatten(F.collect_set(edges)).alias("found")
    )


def _remove_word_ranges(texts: pa.StringArray, edges: pa.ListArray) -> list:
    """Each text's number of words, the text without some ranges of them, and how many those hold.

    A range goes with the white space after it or, at the end of its text, before it.
    """
    words, (edges, rows) = Words.of(texts), flatten_list_column(edges)
    low, high = (edges.clip(0, words.counts[rows]) + words.first[rows]).reshape(-1, 2).T
    order = np.argsort(low)
    low = low[order]
    high = np.maximum.accumulate(high[order])
    rows = rows[::2][order]
    opens = np.ones(len(low), bool)
    opens[1:] = (low[1:] > high[:-1]) | (rows[1:] != rows[:-1])
    low = low[opens]
    high = high[np.roll(opens, -1)]
    rows = rows[opens]

    is_last = high == words.first[rows + 1]
    starts = np.where(
        is_last & (low > words.first[rows]), words.ends[low - 1], words.starts[low]
    )
    ends = np.where(is_last, words.ends[high - 1], words.starts.take(high, mode="clip"))
    kept = replace_byte_ranges(texts, starts, ends, pa.repeat("", len(rows)))
    return [
        words.counts,
        kept,
        np.bincount(rows, high - low, len(texts)).astype(np.int64),
    ]


@leaves_only_result
def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    max_contexts: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut out every word in a run of `window` words that a document with a smaller id has too.

    Returns every row with its text cut, its former `n_words` and `n_removed`, which replace input
    columns of those names. Words count as they are spelled, whatever white space parts them, and
    windows are judged on the input. A null text stays null and has no words. Repeats within one id
    stay, also across repeated rows. Rows without an id neither lose words nor cause others to. An
    empty table stays empty. A long text is searched whole, in some twenty times its size of memory.
    `max_contexts` bounds the occurrences of an anchor in one task, and changes no result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    anchoring = Anchoring.for_window(window)
    key, found, edges, kept = (
        unique_column_name(docs, name) for name in ("key", "found", "edges", "kept")
    )
    ids = as_id_column(id_column)
    text = as_text_column(text_column)
    original = F.col(quoted(text_column))
    keyed = docs.withColumn(key, F.struct(ids, F.xxhash64(original).alias("version")))

    def with_found(rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
        named = table.select(
            F.struct(*_TEXT_KEYS).alias(key), F.col("found").alias(name)
        )
        return lookup(rows, materialise(named), [key])

    # In a fixed order, a repeated attempt of a task forms the same chunks and sends the same rows.
    texts = (
        keyed.filter(ids.isNotNull())
        .select(f"{key}.*", text)
        .sortWithinPartitions(_TEXT_KEYS)
    )
    schema = f"{_POSITION_SCHEMA}, meeting long, context long, verdict long"
    occurrences = map_chunks(
        texts, partial(_find_anchor_occurrences, anchoring=anchoring), schema
    )
    marked = materialise(with_found(keyed, _classify_anchors(occurrences), found))

    is_contested = F.coalesce(F.array_size(f"{found}.contested") > 0, F.lit(False))
    contexts = map_chunks(
        marked.filter(is_contested).select(f"{key}.*", text, f"{found}.contested"),
        partial(_extract_contexts, anchoring=anchoring),
        f"{_POSITION_SCHEMA}, anchor long, before string, after string",
    )
    extended = _extended(materialise(contexts), anchoring, max_contexts)
    rows = with_found(marked.filter(is_contested), extended, edges)
    rows = rows.unionByName(marked.filter(~is_contested), allowMissingColumns=True)

    whole = F.transform(
        f"{found}.copied", lambda at: F.array(at - anchoring.reach, at + window)
    )
    rows = rows.withColumn(
        edges, F.flatten(F.array_compact(F.array(F.flatten(whole), edges)))
    )
    schema = f"n_words long, {kept} string, n_removed long"
    cut = add_columns(
        rows.drop(key, found),
        text_column,
        lambda: _remove_word_ranges,
        schema,
        also=[edges],
    )
    rest = F.when(F.col("n_removed") > 0, F.col(kept)).otherwise(original)
    return cut.withColumn(text_column, rest).drop(kept)
