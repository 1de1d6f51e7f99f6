"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    as_id_column,
    map_chunks,
    concat_ranges,
    unique_column_name,
    as_text_column,
)
from tillroll.llm.hamming import find_hamming_components
from tillroll.llm.words import Words
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import Scratch, materialise

# Matches the seed of Spark's `xxhash64`.
SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def compute_fingerprints(texts: pa.StringArray, shingle_words: int = 3) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in over half of the shingle hashes."""
    words = Words.of(pc.ascii_lower(texts)).joined()
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    first_words = concat_ranges(words.first[:-1], shingle_counts)
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    byte_slices = map(
        slice,
        words.starts[first_words].tolist(),
        words.ends[first_words + shingle_widths[rows] - 1].tolist(),
    )
    shingles = map(words.data.tobytes().__getitem__, byte_slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )

    majority = np.empty((len(texts), 64), bool)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            rows * 256 + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority[:, 8 * byte_idx : 8 * byte_idx + 8] = (
            2 * (histogram @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprint_chunk(chunk: pa.RecordBatch, shingle_words: int) -> dict:
    return {
        "doc_id": chunk["doc_id"],
        "code": compute_fingerprints(chunk["text"], shingle_words),
    }


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning one `(doc_id, fingerprint, component_id)` row per document.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected
    component is identified by its smallest document id. Texts are split on ASCII whitespace, and
    only A to Z are lower-cased. A text with fewer than `shingle_words` words forms one shingle.
    Null and blank texts get fingerprint 0, which is linked like any other. Duplicate rows are
    preserved; rows with a null id are dropped. Fingerprints are deduplicated before the search, so
    exact duplicates add no search cost. Other columns are ignored, and empty input returns no rows.
    Each text is hashed in one piece, which takes about 30 times its size in memory.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts_df = docs_df.select(
        as_id_column(id_column), as_text_column(text_column)
    ).filter("doc_id IS NOT NULL")
    with Scratch(docs_df.sparkSession) as scratch:
        fingerprint_chunk = partial(_fingerprint_chunk, shingle_words=shingle_words)
        fingerprints_df = scratch.keep(
            map_chunks(texts_df, fingerprint_chunk, "doc_id long, code long")
        )
        distinct_fingerprints_df = scratch.keep(
            fingerprints_df.groupBy("code").agg(F.min("doc_id").alias("first_id"))
        )
        components_df = find_hamming_components(
            distinct_fingerprints_df.select("code"), max_distance, scratch
        )
        grouped_df = scratch.keep(
            lookup(
                distinct_fingerprints_df,
                components_df.withColumnRenamed("node", "code"),
                ["code"],
            ).withColumn("component", F.coalesce("component", "code"))
        )
        component_ids_df = grouped_df.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        component_lookup_df = lookup(
            grouped_df, component_ids_df, ["component"]
        ).select("code", "component_id")
        return materialise(
            lookup(fingerprints_df, component_lookup_df, ["code"]).select(
                "doc_id", F.col("code").alias("fingerprint"), "component_id"
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are
    always kept, and all columns are preserved. Texts are shuffled only if there are too many ids to
    drop for a broadcast join.
    """
    groups_df = find_near_duplicate_groups(
        docs_df, shingle_words, max_distance, id_column, text_column
    )
    key_column = unique_column_name(docs_df, "key")
    rank_column = unique_column_name(docs_df, "rank")
    by_id = groups_df.groupBy(F.col("doc_id").alias(key_column))
    is_canonical = F.every(F.col("component_id") == F.col("doc_id"))
    row_count = F.count("doc_id")
    id_stats_df = by_id.agg(is_canonical.alias("stays"), row_count.alias("rows"))
    duplicate_ids_df = materialise(id_stats_df.filter("rows > 1 OR NOT stays"))

    keyed_df = docs_df.withColumn(key_column, as_id_column(id_column))
    duplicate_rows_df = lookup(
        keyed_df,
        duplicate_ids_df.filter("stays").select(key_column),
        [key_column],
        "left_semi",
    )
    # Filtering on the rank lets Spark drop duplicate rows before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(as_text_column(text_column))
    )
    deduplicated_df = (
        duplicate_rows_df.withColumn(rank_column, row_number)
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )
    return (
        lookup(keyed_df, duplicate_ids_df.select(key_column), [key_column], "left_anti")
        .union(deduplicated_df)
        .drop(key_column)
    )
