"""Group spelling variants under the frequent words within edit distance 1.

Two such words are identical outside any span that contains their first difference. The vocabulary
is therefore partitioned into blocks: words of one length, plus those one letter longer, that match
outside one half. Oversized blocks are split in half again until they fit in a task or their span is
a single letter. Each pair then belongs to exactly one block, where it is found with a bit-sliced
position index over the spans. Tasks return one row per word and never emit the pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    group_starts,
    as_id_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_starts,
    split_by_weight,
    as_text_column,
    rebatch_by_key,
)
from tillroll.llm.position_index import PositionIndex
from tillroll.llm.words import to_code_points
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import leaves_only_result, materialise

_NEIGHBOUR_SCHEMA = "word string, n long, n_near long, near string, near_n long"
_MAX_INDEX_BITS = 1 << 27


def _span_width() -> Column:
    return F.col("stop") - F.col("start")


def _split_spans(rows: DataFrame) -> DataFrame:
    """Explode each row into the two halves of its span, each with its own `block` key.

    `start` and `stop` are positions in the block's shorter words, which have `length` letters.
    """
    midpoint = F.shiftright(F.col("start") + F.col("stop"), 1)
    halves = F.array(
        F.struct("start", midpoint.alias("stop")),
        F.struct(midpoint.alias("start"), "stop"),
    )
    affixes = F.left("word", "start"), F.right("word", F.col("length") - F.col("stop"))
    return rows.select("word", "n", "length", F.inline(halves)).withColumn(
        "block", F.concat_ws(" ", "length", "start", "stop", F.concat(*affixes))
    )


def _build_blocks(words: DataFrame, block_letters: int) -> DataFrame:
    word_length = F.length("word")
    unsplit = words.withColumn(
        "length", F.explode(F.array(word_length, word_length - 1))
    )
    rows = _split_spans(
        unsplit.withColumns({"start": F.lit(0), "stop": F.col("length")})
    )
    completed = []
    while True:
        sizes = (
            rows.filter(_span_width() > 1)
            .groupBy("block", _span_width().alias("width"))
            .count()
        )
        too_large = (F.col("count") > 1) & (
            F.col("count") * F.col("width") > block_letters
        )
        oversized = materialise(
            sizes.filter(too_large).select("block", F.lit(True).alias("crowded"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, rows)
        flagged = materialise(lookup(rows, oversized, ["block"]))
        completed.append(flagged.filter("crowded IS NULL").drop("crowded"))
        rows = _split_spans(flagged.filter("crowded"))


def _find_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's neighbour count and best neighbour, given complete equal-width blocks."""
    length, start, stop = (
        rows[name].to_numpy() for name in ("length", "start", "stop")
    )
    code_points, offsets = to_code_points(rows["word"])
    is_longer = np.diff(offsets) > length
    positions = offsets[:-1] + start + np.arange(stop[0] - start[0] + 1)[:, None]
    encoded = pa.array(
        code_points.take(positions, mode="clip").ravel()
    ).dictionary_encode()
    spans = encoded.indices.to_numpy().reshape(positions.shape)

    indexed = np.flatnonzero(~is_longer)
    index = PositionIndex.of(spans[:-1, indexed], len(encoded.dictionary))
    block_offsets = np.append(group_starts(rows["block"]), len(rows))
    bounds = np.searchsorted(indexed, block_offsets)
    block = offsets_to_row_indices(block_offsets)
    matches = index.neighbours(
        spans, is_longer, is_longer & (stop == length), bounds[block], bounds[block + 1]
    )

    order = pc.sort_indices(
        rows, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(order)
    n_near = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(rows), len(rows))
    for probe, hit in matches:
        # Equal-length words match in both directions; otherwise only the longer finds the shorter.
        one_way = is_longer[probe]
        for word, neighbour in (
            (probe, indexed[hit]),
            (indexed[hit[one_way]], probe[one_way]),
        ):
            np.add.at(n_near, word, 1)
            np.minimum.at(best_rank, word, rank[neighbour])
    matched = np.flatnonzero(n_near)
    words = rows.take(matched)
    neighbours = rows.take(order[best_rank[matched]])
    columns = [
        words["word"],
        words["n"],
        n_near[matched],
        neighbours["word"],
        neighbours["n"],
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "near", "near_n"])


def _iter_index_batches(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield batches of equal-width blocks with a bounded index size, skipping one-word blocks."""
    sizes = np.diff(group_starts(rows["block"]), append=len(rows))
    rows = rows.filter(np.repeat(sizes > 1, sizes))
    sizes = sizes[sizes > 1]
    offsets = lengths_to_offsets(sizes)
    widths = (rows["stop"].to_numpy() - rows["start"].to_numpy())[offsets[:-1]]
    index_bits = (
        sizes * widths * np.count_nonzero(np.bincount(to_code_points(rows["word"])[0]))
    )
    for low, high in pairwise([*run_starts(widths), len(widths)]):
        for block_slice in split_by_weight(index_bits[low:high], _MAX_INDEX_BITS):
            yield rows[
                offsets[low + block_slice.start] : offsets[low + block_slice.stop]
            ]


def _search_blocks(batches: Batches) -> Batches:
    for rows in rebatch_by_key(batches, "block"):
        yield from map(_find_neighbours, _iter_index_batches(rows))


def _add_canonical_forms(
    words: DataFrame, ratio: float, block_letters: int
) -> DataFrame:
    by_block = _build_blocks(words, block_letters).repartition("block")
    sorted_blocks = by_block.sortWithinPartitions(_span_width(), "block")
    neighbours = sorted_blocks.mapInArrow(_search_blocks, _NEIGHBOUR_SCHEMA)
    candidate = F.struct((-F.col("near_n")).alias("rarity"), "near")
    best = F.min(F.when(F.col("near_n") >= ratio * F.col("n"), candidate))
    return (
        neighbours.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            best["near"].alias("form"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            (-best["rarity"]).alias("form_n"),
        )
    )


def _resolve_roots(word_forms: DataFrame, ratio: float) -> DataFrame:
    """Map each `form` that has a form of its own to its `root`, using pointer jumping."""
    edges = word_forms.filter("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root"
    )
    roots = edges.join(word_forms.select("form").distinct(), "form", "left_semi")
    # Each hop multiplies the count by at least `ratio`, which bounds the chain length.
    max_count = word_forms.agg(F.max("n")).first()[0] or 0
    hops = 1
    while ratio ** (hops + 2) <= max_count:
        roots = materialise(roots)
        joined = lookup(
            roots, roots.selectExpr("form AS root", "root AS further"), ["root"]
        )
        roots = joined.select("form", F.coalesce("further", "root").alias("root"))
        hops = 2 * hops
    return roots


def extract_words(
    docs: DataFrame, pattern: str = r"\p{L}+", text_column: str = "text"
) -> DataFrame:
    """Return one row with the lower-cased `word` per regex match. Null texts produce no rows."""
    matches = F.regexp_extract_all(as_text_column(text_column), F.lit(pattern), 0)
    return docs.select(F.explode(matches).alias("word")).select(
        F.lower("word").alias("word")
    )


@leaves_only_result
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: float = 10,
    block_letters: int = 1 << 14,
    word_column: str = "word",
    count_column: str | None = None,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per word with at least `min_length` code points and a count, `n`, of at least
    `min_count`. Words are neighbours if they differ by one inserted, deleted or substituted code
    point, and `n_near` is the number of neighbours. A word's `form` is its most frequent neighbour,
    with ties broken in code point order, provided that neighbour's count, `form_n`, is at least
    `ratio` times `n`; otherwise both are null. `root` is the end of the chain of forms, or the word
    itself if it has no form.

    Each row, including duplicates, counts as one occurrence, or as the value of `count_column` if
    given. Null words, null counts and other columns are ignored, and empty input returns no rows.
    Words are compared in full regardless of length. `block_letters` limits the block size and does
    not affect the result.
    """
    if min(min_length, min_count) < 1 or ratio <= 1:
        raise ValueError(
            "min_length and min_count are at least 1, and ratio is above 1"
        )
    weight = as_id_column(count_column, "n") if count_column else F.lit(1).alias("n")
    rows = occurrences.select(as_text_column(word_column), weight).withColumnRenamed(
        "text", "word"
    )
    counts = (
        rows.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = materialise(counts.filter(F.col("n") >= min_count))
    word_forms = materialise(_add_canonical_forms(words, ratio, block_letters))
    root = F.coalesce("root", "form", "word").alias("root")
    return lookup(word_forms, _resolve_roots(word_forms, ratio), ["form"]).select(
        "word", "form", root, "n", "n_near", "form_n"
    )
