"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models are fitted, one on the target texts and one on all texts. A document's
importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their
weights (Xie et al., "Data selection for language models via importance resampling", 2023).
"""

from dataclasses import dataclass
from functools import partial
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    chunk_batches,
    as_id_column,
    map_chunks,
    as_text_column,
)
from tillroll.llm.words import (
    DIGITS,
    LETTERS,
    NON_WHITESPACE,
    Words,
    build_byte_class_table,
    hash_windows,
)
from tillroll.operators.ordered import add_running_totals, assign_range_slices
from tillroll.sources.scratch import Scratch, materialise

# Runs of symbols count as tokens and case is preserved, as both are strong signals of text quality.
_WORD_AND_SYMBOL_CLASSES = build_byte_class_table(LETTERS + DIGITS, NON_WHITESPACE)


def _extract_ngram_features(
    texts: pa.StringArray, num_buckets: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram of up to `order` tokens."""
    words = Words.of(texts, _WORD_AND_SYMBOL_CLASSES)
    hashes, row_indices = words.hashes(), words.rows()
    starts = [words.window_starts(length) for length in range(1, order + 1)]
    ngram_hashes = [
        hash_windows(hashes, length)[positions]
        for length, positions in enumerate(starts, 1)
    ]
    bucket_ids = np.concatenate(ngram_hashes) % np.uint64(num_buckets)
    return row_indices[np.concatenate(starts)], bucket_ids.view(np.int64)


def _count_buckets(texts_df: DataFrame, num_buckets: int, order: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_buckets, np.int64)
        for chunk in chunk_batches(batches):
            counts += np.bincount(
                _extract_ngram_features(chunk["text"], num_buckets, order)[1],
                minlength=num_buckets,
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    counts_df = (
        texts_df.mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
    )
    bucket_ids, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    return np.bincount(bucket_ids, totals, num_buckets)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray
    order: int

    def log_weights(self, texts: pa.StringArray) -> np.ndarray:
        """Return the log importance weight of each text."""
        row_indices, bucket_ids = _extract_ngram_features(
            texts, len(self.log_ratios), self.order
        )
        return np.bincount(row_indices, self.log_ratios[bucket_ids], len(texts)).astype(
            np.float64
        )


def train_importance_model(
    raw_df: DataFrame,
    target_df: DataFrame,
    num_buckets: int = 1 << 16,
    order: int = 2,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit a model on hashed n-gram counts of the raw and target texts. `num_buckets` caps its size.

    Target counts are smoothed towards the raw distribution with one pseudo-count per bucket, so a
    small target has little effect and an empty one gives every text a weight of 1.
    """
    raw_counts, target_counts = (
        _count_buckets(df.select(as_text_column(text_column)), num_buckets, order)
        for df in (raw_df, target_df)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return ImportanceModel(np.log(target_probs / raw_probs), order)


def _compute_log_weights(chunk: pa.RecordBatch, model: ImportanceModel) -> dict:
    return {"doc_id": chunk["doc_id"], "log_weight": model.log_weights(chunk["text"])}


def resample(
    docs_df: DataFrame,
    model: ImportanceModel,
    keep: int | float,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rank all documents by log weight plus Gumbel noise, and flag the top ones as `selected`.

    `keep` is the number of documents to select or, as a float, the fraction (rounded down).
    Returns one row per id with `doc_id`, `log_weight`, `sampling_key`, a 1-based `rank` and
    `selected`. The noise is a hash of `seed` and the id, so task retries are deterministic. Ties
    go to the smaller id. Null and empty texts have a log weight of 0, and duplicate ids keep their
    maximum. Rows with a null id are dropped, other columns are ignored, and empty input returns no
    rows. Each text is processed whole, using about 20 times its size in memory.
    """
    texts_df = docs_df.select(
        as_id_column(id_column), as_text_column(text_column)
    ).filter("doc_id IS NOT NULL")
    compute_weights = partial(_compute_log_weights, model=model)
    weights_df = map_chunks(texts_df, compute_weights, "doc_id long, log_weight double")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2**52
    sort_order = [F.col("sampling_key").desc(), F.col("doc_id")]
    with Scratch(docs_df.sparkSession) as scratch:
        keyed_df = scratch.keep(
            weights_df.groupBy("doc_id")
            .agg(F.max("log_weight").alias("log_weight"))
            .withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))
        )
        k = floor(keep * keyed_df.count()) if isinstance(keep, float) else keep
        sliced_df = assign_range_slices(keyed_df, sort_order, keep=scratch.keep)
        ranked_df = add_running_totals(sliced_df, sort_order, {"rank": F.lit(1)})
        return materialise(
            ranked_df.select(
                *keyed_df.columns, "rank", (F.col("rank") <= k).alias("selected")
            )
        )
