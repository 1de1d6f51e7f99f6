import random

import pytest

from tests.llm.corpus import create_docs_df, edge_case_rows, random_text, split_words
from tests.support import rows_of
from tillroll.llm.anchors import difference_cover
from tillroll.llm.substrings import remove_repeated_passages


def brute_force(rows, window):
    def extract_ngrams(words):
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(split_words(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = extract_ngrams(words) if doc_id is not None else []
        starts = [
            start for start, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, [w for n, w in enumerate(words) if n not in removed], len(
            words
        ), len(removed)


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = remove_repeated_passages(create_docs_df(spark, rows), window, **options)
    actual = [
        (r.doc_id, split_words(r.text), r.n_words, r.n_removed)
        for r in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@pytest.mark.parametrize(
    "period, size", [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_generates_all_residues(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_full_window_at_any_offset_and_ignores_shorter_matches(spark):
    rows = edge_case_rows()
    for a in range(31):
        for length in (49, 50):
            passage = random_text(1000 * length + a, length)
            base_id = 10_000 * length + 100 * a
            rows.append((base_id, f"{random_text(base_id, a)} {passage} end"))
            for b in range(31):
                prefix = " ".join(f"only{base_id}x{b}x{n}" for n in range(b))
                rows.append((base_id + 1 + b, f"{prefix}\n{passage}\ttail{b}"))
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 5, 12])
def test_small_vocabulary_with_duplicate_ids_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-20, 60), random_text(n, rng.randrange(90), 2))
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, window)


@pytest.mark.parametrize("max_contexts", [3, 1000])
def test_matches_extend_beyond_span_in_first_document(spark, max_contexts):
    # Each text extends the same core span by a varying amount, so most matches are between later documents.
    rng = random.Random(0)
    words = random_text(0, 40).split()
    spans = [(18, 24)] + [(rng.randint(8, 18), rng.randint(24, 34)) for _ in range(150)]
    spans.sort(key=lambda span: span[1] - span[0])
    rows = [
        (n, " ".join([random_text(n, n % 9), *words[slice(*span)]]))
        for n, span in enumerate(spans)
    ]
    rows += [
        (500, "ha " * 200),
        (501, "ha " * 11),
        (502, "ha " * 12),
        (499, "ho " + "ha " * 30),
    ]
    assert_matches_brute_force(spark, rows, 12, max_contexts=max_contexts)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\n\na  b\tc y\n"),
        (3, "z a b c\n"),
        (4, "a b c"),
        (5, None),
    ]
    result_df = remove_repeated_passages(create_docs_df(spark, rows), 3)
    expected_texts = [" a b c\n", "x\n\ny\n", "z\n", "", None]
    assert rows_of(result_df.select("doc_id", "text")) == list(
        enumerate(expected_texts, 1)
    )
    assert rows_of(result_df.filter("doc_id = 2").select("n_words", "n_removed")) == [
        (5, 3)
    ]
    assert rows_of(result_df.select("key", "spans", "`a.b`").distinct()) == [
        ("key", "spans", "a.b")
    ]
