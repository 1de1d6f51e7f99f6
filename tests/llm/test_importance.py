from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import create_docs_df, edge_case_rows, random_text
from tests.support import rows_of
from tillroll.llm.importance import ImportanceModel, resample, train_importance_model


def test_log_weights_equal_target_to_raw_log_likelihood_ratio(spark):
    raw = ["a b a", "b c", "c c"]
    target = ["a b"]
    n_buckets = 1 << 16

    def extract_ngrams(text):
        words = text.split()
        return words + list(zip(words, words[1:]))

    raw_counts, target_counts = (
        Counter(g for t in texts for g in extract_ngrams(t)) for texts in (raw, target)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        target_prob = (target_counts[ngram] + n_buckets * raw_prob) / (
            target_counts.total() + n_buckets
        )
        return log(target_prob / raw_prob)

    model = train_importance_model(
        *(create_docs_df(spark, list(enumerate(t))) for t in (raw, target))
    )
    expected = [sum(map(log_ratio, extract_ngrams(text))) for text in raw]
    assert model.log_weights(pa.array(raw)) == pytest.approx(expected)


def test_selects_unseen_texts_similar_to_target(spark):
    clean_rows = [(n, random_text(n, 80, 50)) for n in range(200)]
    # Deliberately corrupted texts.
    corrupted_rows = [
        (n, "!! ".join(random_text(n, 80, 50).upper().split())) for n in range(200, 300)
    ]
    docs = create_docs_df(
        spark,
        clean_rows
        + corrupted_rows
        + edge_case_rows()[:3]
        + clean_rows[:5]
        + [(None, "a")],
    )
    model = train_importance_model(docs, create_docs_df(spark, clean_rows[:100]))
    ranked_df = resample(docs, model, keep=200)
    assert rows_of(ranked_df.filter("selected").select("doc_id")) == [
        (n,) for n in range(200)
    ]
    by_rank = rows_of(ranked_df.select("rank", "sampling_key"))
    assert [rank for rank, _ in by_rank] == list(range(1, 304))
    assert [key for _, key in by_rank] == sorted(
        (key for _, key in by_rank), reverse=True
    )


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    model = ImportanceModel(np.array([log(3)]), order=1)
    docs = create_docs_df(
        spark, [(n, "word" if n % 2 else None) for n in range(20_000)]
    )
    selected = rows_of(
        resample(docs, model, keep=0.05).filter("selected").select("doc_id")
    )
    assert len(selected) == 1000 and 700 < sum(n % 2 for (n,) in selected) < 790
    resampled_df = resample(docs.repartition(5), model, keep=1000)
    assert rows_of(resampled_df.filter("selected").select("doc_id")) == selected


def test_sampling_keys_and_selection_match_brute_force(spark):
    rows = [(n, random_text(n, n % 5)) for n in range(-50, 50)] + [
        (99, random_text(0, 1_000_000))
    ]
    ranked_df = resample(
        create_docs_df(spark, rows),
        ImportanceModel(np.array([-0.5]), 1),
        keep=30,
        seed=7,
    )

    def compute_sampling_key(doc_id, text):
        seed_hash = xxhash.xxh64_intdigest((7).to_bytes(4, "little"), 42)
        doc_hash = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), seed_hash
        )
        return -0.5 * len(text.split()) - log(-log(((doc_hash >> 12) + 0.5) / 2**52))

    expected_keys = {
        doc_id: compute_sampling_key(doc_id, text) for doc_id, text in rows
    }
    assert dict(ranked_df.select("doc_id", "sampling_key").collect()) == pytest.approx(
        expected_keys
    )
    selected = ranked_df.filter("selected").orderBy("rank").collect()
    assert [row.doc_id for row in selected] == sorted(
        expected_keys, key=expected_keys.get, reverse=True
    )[:30]
