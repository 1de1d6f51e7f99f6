"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Each text has two views. The template view replaces numbers, names and units with typed
placeholders; see `slots`. The literal view keeps them, and catches copies with different casing,
where names cannot be detected. Document windows are joined to item windows by hash, and a template
match counts only if its slots are filled consistently.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    chunk_batches,
    as_id_column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    unique_column_name,
    as_text_column,
)
from tillroll.llm.slots import NAME, NUMBER, UNIT, WORD, Template
from tillroll.llm.words import Words, combine_hashes, hash_windows
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import Scratch, materialise

# Hash bits used to index the pre-join bitmap filter, which takes 8 MB regardless of benchmark size.
_FILTER_BITS = 26

_WINDOWS_SCHEMA = """id long, version long, position long, token long,
    length int, hash long, literal boolean"""
_SLOT_VARIABLES_SCHEMA = "slots array<struct<variable long, kin long>>"
_SLOT_VALUES_SCHEMA = (
    "slots array<struct<value long, head long, tail long, is_name boolean>>"
)


def _with_text_version(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `id` and `text`, adding a `version` hash to distinguish texts that share an id."""
    texts = df.select(as_id_column(id_column, "id"), as_text_column(text_column))
    return texts.withColumn("version", F.xxhash64("text"))


def _template_hashes(
    read: Template, starts: np.ndarray, length: int, min_fixed: int
) -> np.ndarray:
    """Hash the template window at each start position.

    A window containing only placeholders would match any list. If a window has fewer than
    `min_fixed` plain words, names keep their literal values, followed by units and then numbers
    until enough symbols are fixed.
    """

    def with_placeholders(is_fixed: np.ndarray) -> np.ndarray:
        return np.where(is_fixed, read.values, read.types.view(np.uint64))

    is_fixed, ambiguous = read.types == WORD, np.arange(len(starts))
    hashes = hash_windows(with_placeholders(is_fixed), length)[starts]
    for slot_type in (NAME, UNIT, NUMBER):
        fixed_cumsum = lengths_to_offsets(is_fixed)
        ambiguous = ambiguous[
            fixed_cumsum[starts[ambiguous] + length] - fixed_cumsum[starts[ambiguous]]
            < min_fixed
        ]
        is_fixed |= read.types == slot_type
        symbols = with_placeholders(is_fixed)
        for offset in range(length):
            hashes[ambiguous] = combine_hashes(
                hashes[ambiguous], symbols[starts[ambiguous] + offset]
            )
    return ~hashes


def _iter_views(read: Template, length: int, min_fixed: int) -> Iterator[tuple]:
    """Yield `(is_literal, symbols, window_starts, hashes)` for the literal and template views."""
    starts = read.tokens.window_starts(length)
    yield True, read.tokens, starts, hash_windows(read.literal, length)[starts]
    starts = read.symbols.window_starts(length)
    yield False, read.symbols, starts, _template_hashes(read, starts, length, min_fixed)


def _describe_slot_variables(
    read: Template, slots: np.ndarray, window_starts: np.ndarray
) -> dict:
    """Map each item slot to the first slot with the same value (`variable`) and person (`kin`).

    Names are treated as the same person if they share their first or last word. Both positions are
    relative to the start of the window.
    """
    row_indices = read.symbols.rows().view(np.uint64)

    def find_first_occurrences(hashes: np.ndarray) -> np.ndarray:
        keys = combine_hashes(
            combine_hashes(hashes, row_indices), read.types.view(np.uint64)
        )
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return first_indices[inverse[slots]] - window_starts

    first_mentions = np.minimum(
        find_first_occurrences(read.heads), find_first_occurrences(read.tails)
    )
    return {"variable": find_first_occurrences(read.values), "kin": first_mentions}


def _describe_slot_values(
    read: Template, slots: np.ndarray, window_starts: np.ndarray
) -> dict:
    """Return the value, head and tail hashes of each document slot, and whether it is a name."""
    hashes = {"value": read.values, "head": read.heads, "tail": read.tails}
    slot_hashes = {
        name: values[slots].view(np.int64) for name, values in hashes.items()
    }
    return slot_hashes | {"is_name": read.types[slots] == NAME}


def _window_rows(
    batches: Batches,
    lengths: Sequence[int],
    min_fixed: int,
    choose: Callable,
    describe: Callable,
) -> Batches:
    """Emit one row per window selected by `choose`, with slot fields computed by `describe`."""
    for chunk in chunk_batches(batches):
        template = Template.of(chunk["text"])
        slots = np.flatnonzero(template.types != WORD)
        for length in lengths:
            for is_literal, symbols, starts, hashes in _iter_views(
                template, length, min_fixed
            ):
                is_selected = choose(symbols, starts, hashes, length)
                starts = starts[is_selected]
                hashes = hashes[is_selected]
                row_indices = np.searchsorted(symbols.first, starts, "right") - 1
                token_starts = starts if is_literal else template.cuts[starts]
                low, high = np.searchsorted(
                    slots, [starts, starts + (0 if is_literal else length)]
                )
                fields = describe(
                    template,
                    slots[concat_ranges(low, high - low)],
                    starts.repeat(high - low),
                )
                slot_structs = pa.StructArray.from_arrays(fields.values(), list(fields))
                yield pa.record_batch(
                    {
                        "id": chunk["id"].take(row_indices),
                        "version": chunk["version"].take(row_indices),
                        "position": starts - symbols.first[row_indices],
                        "token": token_starts - template.tokens.first[row_indices],
                        "length": np.full(len(starts), length, np.int32),
                        "hash": hashes.view(np.int64),
                        "literal": np.full(len(starts), is_literal),
                        "slots": to_list_array(
                            slot_structs, lengths_to_offsets(high - low)
                        ),
                    }
                )


def _item_windows(items: DataFrame, window: int, min_fixed: int) -> DataFrame:
    """Return the distinct item windows and their slot variables, each under its smallest item id.

    Deduplicating keeps the cost of a match independent of how many items share a template.
    """

    def has_expected_length(
        symbols: Words, starts: np.ndarray, hashes: np.ndarray, length: int
    ) -> np.ndarray:
        return np.minimum(symbols.counts, window)[symbols.rows()[starts]] == length

    extract_windows = partial(
        _window_rows,
        lengths=range(1, window + 1),
        choose=has_expected_length,
        describe=_describe_slot_variables,
    )
    windows = items.mapInArrow(
        partial(extract_windows, min_fixed=min_fixed),
        f"{_WINDOWS_SCHEMA}, {_SLOT_VARIABLES_SCHEMA}",
    )
    first_occurrence = F.min(F.struct("id", "position"))
    return windows.groupBy("hash", "length", F.col("slots").alias("variables")).agg(
        first_occurrence["id"].alias("item_id"),
        first_occurrence["position"].alias("item_position"),
    )


def _build_hash_filter(windows: DataFrame) -> Callable:
    """Build a bitmap filter on the top bits of the window hashes, with no false negatives."""
    bit_index = F.shiftrightunsigned("hash", 64 - _FILTER_BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_words = (
        windows.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()

    def might_contain(
        symbols: Words, starts: np.ndarray, hashes: np.ndarray, length: int
    ) -> np.ndarray:
        top_bits = (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
        return (bitmap.view(np.uint8)[top_bits >> 3] >> (top_bits & 7)) & 1 == 1

    return might_contain


def _find_consistent_alignments(matches: DataFrame) -> DataFrame:
    """Return the matching `tokens` for each item-document alignment with consistent bindings."""

    def build_binding(item_slot: Column, doc_slot: Column) -> Column:
        positions = (
            (item_slot[n] + F.col("item_position")).alias(n)
            for n in ("variable", "kin")
        )
        return F.struct(
            *positions,
            *(doc_slot[n].alias(n) for n in ("value", "head", "tail", "is_name")),
        )

    def has_functional_dependency(
        key: str, value: str, bindings: Column | str = "bindings"
    ) -> Column:
        keys = F.transform(bindings, lambda binding: binding[key])
        pairs = F.transform(
            bindings, lambda binding: F.xxhash64(binding[key], binding[value])
        )
        return F.size(F.array_distinct(keys)) == F.size(F.array_distinct(pairs))

    shift = (F.col("position") - F.col("item_position")).alias("shift")
    alignments = matches.groupBy("id", "version", "item_id", "literal", shift).agg(
        F.collect_set("token").alias("tokens"),
        F.flatten(F.collect_set(F.zip_with("variables", "slots", build_binding))).alias(
            "bindings"
        ),
    )
    has_consistent_values = has_functional_dependency(
        "variable", "head"
    ) | has_functional_dependency("variable", "tail")
    has_distinct_names = has_functional_dependency(
        "value", "kin", F.filter("bindings", lambda binding: binding["is_name"])
    )
    return alignments.filter(has_consistent_values & has_distinct_names)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_fixed: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Find documents that share `window` consecutive symbols with a benchmark item.

    Returns one row per document with `doc_id`, the smallest matching `item_id`, the number of
    matching `windows`, and `verbatim`, which is false if the document matches only with different
    numbers, names or units. Such a match counts only if, across all windows in the same alignment,
    values repeated in the item are also repeated in the document and distinct people stay distinct.
    Each window keeps at least `min_fixed` symbols literal (all of them, if it is shorter); see
    `_template_hashes`. A window shared by several items is attributed to the smallest item id.

    Items shorter than `window` must match in full, even single words. Items without tokens,
    including nulls, match nothing. Null texts are never flagged, documents with null ids are
    skipped, duplicate rows count once, and other columns are ignored. If either input is empty, so
    is the result. Long texts are not split and need roughly 30 times their size in memory.
    """
    if window < 1:
        raise ValueError("a window has at least one token")
    items = _with_text_version(benchmark, item_id_column, item_text_column)
    texts = _with_text_version(docs, id_column, text_column).filter("id IS NOT NULL")
    with Scratch(docs.sparkSession) as scratch:
        item_windows = scratch.keep(_item_windows(items, window, min_fixed))
        extract_candidates = partial(
            _window_rows,
            lengths=item_windows.agg(F.collect_set("length")).first()[0],
            min_fixed=min_fixed,
            choose=_build_hash_filter(item_windows),
            describe=_describe_slot_values,
        )
        doc_windows = texts.mapInArrow(
            extract_candidates, f"{_WINDOWS_SCHEMA}, {_SLOT_VALUES_SCHEMA}"
        )
        alignments = _find_consistent_alignments(
            lookup(doc_windows, item_windows, ["hash", "length"], "inner")
        )
        return materialise(
            alignments.groupBy(F.col("id").alias("doc_id")).agg(
                F.min("item_id").alias("item_id"),
                F.size(F.array_distinct(F.flatten(F.collect_list("tokens")))).alias(
                    "windows"
                ),
                F.max("literal").alias("verbatim"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    **options: int | str,
) -> DataFrame:
    """Drop rows whose id is flagged by `find_contamination`, preserving the input columns."""
    contaminated_df = find_contamination(
        docs, benchmark, id_column=id_column, **options
    )
    join_key = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(join_key, as_id_column(id_column))
    return lookup(
        keyed_df,
        contaminated_df.select(as_id_column("doc_id", join_key)),
        [join_key],
        "left_anti",
    ).drop(join_key)
