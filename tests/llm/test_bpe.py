import json
import os
import random
from itertools import product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    random_text,
    sha256,
    tokenizer_edge_case_texts,
)
from tests.support import rows_of, table
from tillroll.llm import queries
from tillroll.llm.bpe import BytePairEncoding, decode_ids, encode_texts
from tillroll.llm.byte_pairs import NONE, Merges
from tillroll.llm.words import to_byte_buffer
from tillroll.sources.tables import read_table


def reference_token_ids(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("special", [True, False])
@settings(deadline=None, max_examples=200)
@given(tokenizer_edge_case_texts())
def test_encode_matches_reference_and_round_trips(encoding, library, special, texts):
    ids = encoding.encode(pa.array(texts, pa.string()), special)
    assert ids.to_pylist() == reference_token_ids(library[special], texts)
    assert encoding.decode(ids).to_pylist() == texts


def test_splitting_matches_reference_across_unicode(encoding, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x110000, 37),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)}1  {chr(code_point)}"
        for code_point in code_points
    ]
    assert encoding.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library[False], texts
    )


def test_encodes_very_long_words_and_whitespace_runs(encoding, library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = [
        letters,
        "b" + "a" * 100_001,
        "a" + "\n" * 100_001 + "b",
        "=" * 999 + " " * 70_000,
    ]
    assert encoding.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library[False], texts
    )
    huge_text = pa.array(["a" + "\n" * 2_000_000 + "b"])
    assert encoding.decode(encoding.encode(huge_text)) == huge_text


def test_megabyte_word_is_merged_in_small_chunks(encoding, library, monkeypatch):
    word = "".join(random.Random(0).choices(ascii_letters, k=1_000_000))
    max_lengths, original_apply = [], Merges.apply

    def spy_apply(merges, data, offsets):
        max_lengths.append(np.diff(offsets).max(initial=0))
        return original_apply(merges, data, offsets)

    monkeypatch.setattr(Merges, "apply", spy_apply)
    assert encoding.encode(pa.array([word])).to_pylist() == reference_token_ids(
        library[False], [word]
    )
    assert 0 < max(max_lengths) < 1000


def test_speculation_flags_exactly_the_incorrect_proposals(encoding, library):
    words = [*random_text(0, 3000).split(), "the", "tokenization", "aaaaaaa"]
    data, offsets = to_byte_buffer(pa.array(words))
    ids_by_position, failed = encoding.speculate(data, offsets)
    proposed = [
        [n for n in word if n != NONE]
        for word in np.split(ids_by_position, offsets[1:-1])
    ]
    expected = reference_token_ids(library[False], words)
    assert failed.tolist() == [
        n for n in range(len(words)) if proposed[n] != expected[n]
    ]
    assert 0 < len(failed) < len(words)


def make_random_tokenizer(seed):
    """Build a two-letter BPE tokenizer with random, overlapping merges and unreachable tokens."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {token: n for n, token in enumerate(tokens[:1:-1] + alphabet)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    return tokenizer


@pytest.mark.parametrize("seed", range(20))
def test_all_short_words_match_reference_with_random_merges(tmp_path, seed):
    tokenizer = make_random_tokenizer(seed)
    path = str(tmp_path / "tokenizer.json")
    tokenizer.save(path)
    words = [
        "".join(word)
        for length in range(1, 11)
        for word in product("ab", repeat=length)
    ]
    ids = BytePairEncoding.load(path).encode(pa.array(words))
    assert ids.to_pylist() == reference_token_ids(tokenizer, words)


@pytest.mark.parametrize("seed", range(20))
def test_chunked_merge_matches_whole_word_merge_for_any_chunk_size(tmp_path, seed):
    rng = random.Random(seed)
    path = str(tmp_path / "tokenizer.json")
    make_random_tokenizer(seed).save(path)
    merges = BytePairEncoding.load(path).merges
    # In a periodic word, shifting one boundary changes every subsequent token.
    words = ["b" + "a" * 301, "a" + "ab" * 150, "a", "b" * 97]
    words += ["".join(rng.choices("ab", k=rng.randint(1, 120))) for _ in range(200)]
    data, offsets = to_byte_buffer(pa.array(words))
    expected = merges.apply(data, offsets).tolist()
    for chunk_bytes in (1, 2, 3, 7, 48):
        assert merges.apply_in_pieces(data, offsets, chunk_bytes).tolist() == expected


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(make_random_tokenizer(0).to_str())
    config["pre_tokenizer"], config["model"]["dropout"] = {"type": "Whitespace"}, 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(
        ValueError, match="not supported: a pre-tokenizer .* ByteLevel, dropout"
    ):
        BytePairEncoding.load(str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("add_prefix_space", [True, False])
@pytest.mark.parametrize("use_regex", [True, False])
def test_supports_custom_normalizer_and_pre_tokenizer(
    tmp_path, add_prefix_space, use_regex
):
    tokenizer = make_random_tokenizer(0)
    path = str(tmp_path / "tokenizer.json")
    tokenizer.normalizer = tokenizers.normalizers.Lowercase()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=add_prefix_space, use_regex=use_regex
    )
    tokenizer.add_special_tokens(["end"])
    tokenizer.save(path)
    texts = ["", "ABab  bA", " a", "end", "END", "abendendBA", "", "É\n"]
    ids = BytePairEncoding.load(path).encode(pa.array(texts), special_tokens=True)
    assert ids.to_pylist() == reference_token_ids(tokenizer, texts)


@pytest.fixture(scope="module")
def with_word_ends():
    """Return our encoding and the reference for a lowercasing BPE with an end-of-word suffix."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return BytePairEncoding.load(path), tokenizers.Tokenizer.from_file(path)


@settings(deadline=None, max_examples=200)
@given(tokenizer_edge_case_texts())
def test_end_of_word_suffix_encoding_matches_reference(with_word_ends, texts):
    encoding, reference = with_word_ends
    ids = encoding.encode(pa.array(texts, pa.string()), special_tokens=True)
    assert ids.to_pylist() == reference_token_ids(reference, texts)


def test_end_of_word_suffix_works_in_spark_tasks_and_decodes_to_space(
    spark, with_word_ends
):
    encoding, reference = with_word_ends
    rows = [
        (-5, "Hello,\n WORLD<|endoftext|>"),
        (-6, random_text(0, 2000).replace(" ", "")),
    ]
    rows += edge_case_rows()
    actual = decode_ids(
        encode_texts(create_docs_df(spark, rows), encoding), encoding
    ).collect()
    assert [row.ids for row in actual] == reference_token_ids(
        reference, [row.text or "" for row in actual]
    )
    assert [row.decoded for row in actual if row.doc_id == -5] == [
        "hello , world <|endoftext|>"
    ]


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256)))
def test_decode_matches_reference_for_arbitrary_ids(encoding, library, ids):
    decoded = encoding.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library[True].decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip_and_preserve_columns(spark, encoding, library):
    docs = create_docs_df(spark, edge_case_rows())
    round_trip_df = decode_ids(
        encode_texts(docs.selectExpr("*", "1 ids", "2 decoded"), encoding), encoding
    )
    assert sorted(round_trip_df.columns) == sorted([*docs.columns, "ids", "decoded"])
    assert rows_of(round_trip_df.drop("ids", "decoded")) == rows_of(docs)
    for row in round_trip_df.collect():
        assert [row.ids] == reference_token_ids(library[True], [row.text or ""])
        assert row.decoded == (row.text or "")


def test_decode_skips_null_and_unknown_ids(spark, encoding):
    rows = [(1, None), (2, []), (3, [64, None, -1, 2**40, 65])]
    ids_df = table(spark, rows, "n int, ids array<long>")
    assert rows_of(decode_ids(ids_df, encoding).drop("ids")) == [
        (1, ""),
        (2, ""),
        (3, "ab"),
    ]


def test_token_round_trips_query_digests_match_reference(spark, sample_dir, library):
    doc_ids, texts = zip(
        *rows_of(read_table(spark, sample_dir, "documents")["doc_id", "text"])
    )
    encoded = reference_token_ids(library[True], [text or "" for text in texts])
    decoded = library[True].decode_batch(encoded, skip_special_tokens=False)
    assert rows_of(queries.token_round_trips(spark, sample_dir)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in zip(doc_ids, encoded, decoded)
    ]
