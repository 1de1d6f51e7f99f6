import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    edge_case_rows,
    random_text,
    split_words,
)
from tillroll.llm import array_files, hash_tables
from tillroll.llm.kneser_ney import (
    estimate_discounts,
    load_language_model,
    score_texts,
    train_language_model,
)


def extract_ngrams(text, order):
    tokens = ["\t"] * (order - 1) + split_words(ascii_lower(text)) + ["\n"]
    return [tuple(tokens[n : n + order]) for n in range(len(tokens) - order + 1)]


def build_reference_model(texts, order):
    """Build a dict-based Kneser-Ney model: a function from an n-gram to P(last token | context)."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter()
        for ngram, count in counts[length + 1].items():
            counts[length][ngram[1:]] += count if ngram[1] == "\t" else 1
    discounts = {}
    context_totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for length, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[length] = (
            0,
            *estimate_discounts(*(count_of_counts[n] for n in (1, 2, 3, 4))),
        )
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[length][min(count, 3)]

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        if not context_totals[ngram[:-1]]:
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + backoff_mass[ngram[:-1]] * probability(ngram[1:])
        ) / context_totals[ngram[:-1]]

    return probability


def markov_chain_text(seed):
    """Generate a text in which each word depends on the previous word."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(40):
        word_id = (word_id * 7 + int(rng.paretovariate(1.0))) % 150
        words.append(f"W{word_id}")
    return " ".join(words)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    assert estimate_discounts(3, 0, 0, 0) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize("bits", [3, 12, 64])
def test_sorts_hashes_that_differ_only_in_low_bits(bits):
    keys = np.random.default_rng(bits).integers(2**bits, size=1000, dtype=np.uint64)
    sort_indices, sorted_keys = hash_tables.sort_hashes(keys)
    assert sort_indices.tolist() == np.argsort(keys, kind="stable").tolist()
    assert sorted_keys.tolist() == sorted(keys.tolist())


def test_reference_model_probabilities_sum_to_one():
    texts = [markov_chain_text(n) for n in range(50)]
    tokens = {ngram[0] for text in texts for ngram in extract_ngrams(text, 1)} | {
        "unknown"
    }
    probability = build_reference_model(texts, 3)
    for context in (("\t", "\t"), extract_ngrams(texts[0], 2)[5], ("no", "such")):
        assert sum(probability((*context, token)) for token in tokens) == pytest.approx(
            1
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_rows = (
        [(n, markov_chain_text(n)) for n in range(150)]
        + edge_case_rows()[:7]
        + [(0, "a b")] * 300
    )
    rows = (
        train_rows[:9]
        + [(n, markov_chain_text(n)) for n in range(1000, 1030)]
        + edge_case_rows()
    )
    docs = create_docs_df(spark, train_rows)
    train_language_model(docs, str(tmp_path / "a"), order, shard_ngrams=300, passes=2)
    model = load_language_model(spark, str((tmp_path / "a").rename(tmp_path / "moved")))
    scored_rows = score_texts(create_docs_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )

    probability = build_reference_model([text for _, text in train_rows], order)
    unigram_counts = Counter(
        ngram for _, text in train_rows for ngram in extract_ngrams(text, 1)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    assert model.train_tokens == unigram_counts.total()
    for row in scored_rows:
        text = dict(rows)[row.doc_id]
        tokens = extract_ngrams(text, 1)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in unigram_counts for t in tokens),
        )
        expected_base_score = sum(
            log10((unigram_counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert row.score == pytest.approx(
            sum(log10(probability(g)) for g in extract_ngrams(text, order))
        )
    if order > 1:
        assert all(
            row.score > row.base_score
            for row in scored_rows
            if (row.doc_id or 0) >= 1000
        )


def test_model_trained_on_empty_corpus_has_only_unknown_token(spark, tmp_path):
    model = train_language_model(create_docs_df(spark, []), str(tmp_path))
    (row,) = score_texts(create_docs_df(spark, [(1, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_model_in_unmounted_directory_is_fetched_per_shard(
    spark, tmp_path, monkeypatch
):
    docs = create_docs_df(spark, [(1, "a b"), (2, "b")])
    monkeypatch.setattr(array_files, "_is_mounted", lambda address: False)
    model = train_language_model(docs, str(tmp_path), order=1)
    probability = build_reference_model(["a b", "b"], 1)
    (row,) = score_texts(docs.filter("doc_id = 2"), model).collect()
    assert row.score == pytest.approx(log10(probability(("b",)) * probability(("\n",))))
    assert not spark.sparkContext.listFiles
    with pytest.raises(FileExistsError):
        train_language_model(docs, str(tmp_path))


def test_shard_count_grows_with_corpus_size_for_fixed_vocabulary(spark, tmp_path):
    text = " ".join(f"w{n}" for n in range(4000))
    shard_counts = {}
    for n_blocks in (1, 12):
        docs = spark.range(0, n_blocks, 1, n_blocks).selectExpr(
            "id AS doc_id", f"'{text}' AS text"
        )
        model = train_language_model(
            docs, str(tmp_path / str(n_blocks)), 1, shard_requests=6000
        )
        shard_counts[n_blocks] = model.levels[0].shards
    assert shard_counts[1] == 1 and 7 <= shard_counts[12] <= 11

    probability = build_reference_model([text] * 12, 1)
    (row,) = score_texts(create_docs_df(spark, [(1, text)]), model).collect()
    assert row.score == pytest.approx(
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 1))
    )


@pytest.fixture
def log(tmp_path, monkeypatch):
    """Return the path of a log file with one line for each time a task memory-maps an array."""
    log_path = tmp_path / "log"
    original_map_array = hash_tables.map_array

    def spy_map_array(address, stem, name):
        with open(log_path, "a") as file:
            file.write(f"{address}/{stem}.{name}\n")
        return original_map_array(address, stem, name)

    monkeypatch.setattr(hash_tables, "map_array", spy_map_array)
    return log_path


def test_large_corpus_splits_single_shard_lookups_into_many_groups(
    spark, tmp_path, log
):
    train_text = random_text(0, 300)
    model = train_language_model(
        create_docs_df(spark, [(0, train_text)]), str(tmp_path / "model"), 2
    )
    assert [level.shards for level in model.levels] == [1, 1]

    rows = [(n, random_text(n, 1500)) for n in range(16)]
    docs = create_docs_df(spark, rows).repartitionByRange(16, "doc_id")
    scored_df = score_texts(docs, model, passes=1, shard_requests=100)
    probability = build_reference_model([train_text], 2)
    expected = {
        n: sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 2))
        for n, text in rows
    }
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )
    assert min(Counter(log.read_text().split()).values()) >= 8


def test_each_pass_maps_shard_at_most_once_regardless_of_block_count(
    spark, tmp_path, log
):
    rows = [(n, random_text(n, 1500)) for n in range(16)]
    docs = create_docs_df(spark, rows).repartitionByRange(16, "doc_id")
    model = train_language_model(
        docs, str(tmp_path / "model"), 2, shard_ngrams=12, passes=1
    )
    scores = dict(
        score_texts(docs, model, passes=2).select("doc_id", "score").collect()
    )
    probability = build_reference_model([text for _, text in rows], 2)
    expected = {
        n: sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 2))
        for n, text in rows
    }
    assert scores == pytest.approx(expected)
    assert 2000 < sum(level.shards for level in model.levels) < 3000
    assert max(Counter(log.read_text().split()).values()) <= 2

    log.write_text("")
    score_texts(create_docs_df(spark, [(1, "wb")]), model)
    assert len({file.rpartition(".")[0] for file in log.read_text().split()}) <= 2 * 3
