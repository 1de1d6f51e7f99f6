from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    sha256,
    tokenizer_edge_case_texts,
)
from tests.support import rows_of, table
from tillroll.llm import queries
from tillroll.llm.alignment import AlignmentSide, align_tokens, count_links, score_links
from tillroll.llm.sentence_pieces import SentencePieces
from tillroll.sources.tables import read_table

EDGE_CASE_TEXTS = [
    " a",
    "a  b\n c ",
    " ",
    "mark ▁ inside",
    "<s>x</s><unk> <0x41>",
    "🙂" * 9,
    "It's 1234.",
]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieces.load()


@pytest.fixture(scope="module")
def plain_tokens(library, pieces):
    """Return a reference function that maps a text to each side's {end byte offset: token id}."""

    def tokenize(text):
        if not text or "▁" in text:
            return {}, {}
        a = library[False].encode(" " + text, add_special_tokens=False)
        b = pieces.processor.encode(text)
        piece_bytes = (
            pieces.processor.id_to_piece(n).replace("▁", " ").encode() for n in b
        )
        byte_lengths = (
            1 if pieces.processor.is_byte(n) else len(piece)
            for n, piece in zip(b, piece_bytes)
        )
        return dict(zip(accumulate(map(len, a.tokens)), a.ids)), dict(
            zip(accumulate(byte_lengths), b)
        )

    return tokenize


def reference_groups(a, b):
    spans = pairwise([0, *sorted(a.keys() & b.keys())])
    return [
        [
            [side[end] for end in range(low + 1, high + 1) if end in side]
            for side in (a, b)
        ]
        for low, high in spans
    ]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


@settings(deadline=None, max_examples=300)
@given(tokenizer_edge_case_texts())
def test_per_word_sentencepiece_encoding_matches_whole_text(pieces, texts):
    ids = pieces.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [pieces.processor.encode(text) for text in texts]


def test_overlaps_and_groups_match_brute_force(spark, encoding, pieces, plain_tokens):
    rows = [row for row in edge_case_rows() if row[0] != 906] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    docs = create_docs_df(spark, rows)
    aligned_df = align_tokens(
        docs.selectExpr("*", "0 links"),
        AlignmentSide(encoding, " "),
        AlignmentSide(pieces),
    )
    assert aligned_df.columns[: len(docs.columns)] == docs.columns
    aligned_rows = aligned_df.collect()
    assert Counter(row[: len(docs.columns)] for row in aligned_rows) == Counter(
        rows_of(docs)
    )
    for row in aligned_rows:
        a, b = plain_tokens(row.text)
        groups = reference_groups(a, b)
        assert (row.a_ids, row.b_ids) == (list(a.values()), list(b.values()))
        assert list(zip(row.a_overlaps, row.b_overlaps, strict=True)) == [
            (i, j)
            for i, (a_start, a_end) in enumerate(pairwise([0, *a]))
            for j, (b_start, b_end) in enumerate(pairwise([0, *b]))
            if a_start < b_end and b_start < a_end
        ]
        assert row.a_group_ends == list(accumulate(len(ids) for ids, _ in groups))
        assert row.b_group_ends == list(accumulate(len(ids) for _, ids in groups))
        assert [divmod(link, 2**32) for link in row.links] == [
            (x[-1], y[-1]) for x, y in groups
        ]
        assert row.groups == format_groups(groups)


def test_tied_links_all_count_as_best_and_unknown_links_score_zero(spark):
    def pack_links(*pairs):
        return [a * 2**32 + b for a, b in pairs]

    schema = "n int, links array<long>, n_best string, scores string"
    observed_df = table(
        spark,
        [(1, pack_links((1, 7), (1, 7), (2, 7))), (2, pack_links((2, 7), (3, 7)))],
        schema,
    )
    assert rows_of(count_links(observed_df)) == [(1, 7, 2), (2, 7, 2), (3, 7, 1)]
    input_df = observed_df.union(
        table(spark, [(3, pack_links((9, 9))), (4, []), (5, None)], schema)
    )
    scored_df = score_links(input_df, count_links(observed_df)).select(
        "n", "n_best", "count_sum"
    )
    assert rows_of(scored_df) == [(1, 3, 6), (2, 1, 3), (3, 0, 0), (4, 0, 0), (5, 0, 0)]


def test_token_alignments_query_matches_brute_force(
    spark, test_data, tmp_path, plain_tokens
):
    sample = rows_of(
        read_table(spark, str(test_data / "sf0.001"), "documents")["doc_id", "text"]
    )
    edge_cases = (
        [text for _, text in edge_case_rows()]
        + EDGE_CASE_TEXTS
        + [random_text(1, 70_000)]
    )
    rows = list(enumerate(edge_cases, -len(edge_cases))) + sample
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    tokens = {doc_id: plain_tokens(text) for doc_id, text in rows}
    links = {
        n: [(a[end], b[end]) for end in a if end in b] for n, (a, b) in tokens.items()
    }
    counts = Counter(link for doc_links in links.values() for link in doc_links)
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    expected = []
    for doc_id, (a, b) in tokens.items():
        groups, doc_links = reference_groups(a, b), links[doc_id]
        n_best = sum(counts[link] == max_counts[link[1]] for link in doc_links)
        metrics = (
            len(a),
            len(b),
            len(groups),
            len(doc_links),
            n_best,
            sum(map(counts.get, doc_links)),
        )
        expected.append((doc_id, *metrics, sha256(format_groups(groups)) if a else ""))
    assert rows_of(queries.token_alignments(spark, str(tmp_path))) == expected
