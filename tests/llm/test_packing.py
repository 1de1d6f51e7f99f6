from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_docs_df, edge_case_rows, random_text
from tests.support import rows_of, table
from tillroll.llm.array_files import arrow_address
from tillroll.llm.best_fit import best_fit_decreasing
from tillroll.llm.packing import (
    pack_documents,
    pack_lengths,
    plan_sequences,
    compute_training_costs,
)
from tillroll.llm.token_files import write_token_files

LENGTHS = st.lists(st.integers(1, 32), min_size=1).map(
    lambda lengths: sorted(lengths, reverse=True)
)


def reference_packing(lengths, costs):
    """Pack by linear scan and return each bin as (final size, piece indices)."""
    bins = []
    for index, length in enumerate(lengths):
        # Break best-fit ties in favor of the most recently used bin.
        best_bin = min(
            (b for b in reversed(bins) if b[0] >= length),
            key=itemgetter(0),
            default=None,
        )
        if best_bin:
            bins.remove(best_bin)

        def cost_per_token(size):
            fitting_tokens = sum(
                other for other in lengths[index + 1 :] if length + other <= size
            )
            return costs[size] / min(size, length + fitting_tokens)

        free, indices = best_bin or (
            min((s for s in costs if s >= length), key=cost_per_token),
            [],
        )
        bins.append((free - length, [*indices, index]))
    contents = sorted(
        (indices, sum(lengths[index] for index in indices)) for _, indices in bins
    )
    return [
        (min((s for s in costs if s >= used), key=costs.get), indices)
        for indices, used in contents
    ]


@given(LENGTHS, st.lists(st.integers(1, 40), min_size=3, max_size=3))
def test_variable_size_bins_match_brute_force(lengths, bin_costs):
    costs = dict(zip((8, 20, 32), bin_costs))
    bins, _, sizes = pack_lengths(np.array(lengths), costs)
    pieces_by_bin = [
        np.flatnonzero(bins == bin_id).tolist() for bin_id in range(bins.max() + 1)
    ]
    assert [
        (sizes[pieces[0]], pieces) for pieces in pieces_by_bin
    ] == reference_packing(lengths, costs)


@given(LENGTHS)
def test_best_fit_decreasing_matches_linear_scan(lengths):
    free = []
    for length in lengths:
        best_fit = min((space for space in free if space >= length), default=None)
        if best_fit is not None:
            free.remove(best_fit)
        free.append((best_fit or 32) - length)
    bins, _ = best_fit_decreasing(np.array(lengths), 32)
    assert sorted(32 - np.bincount(bins, lengths)) == sorted(free)


@given(LENGTHS)
def test_bins_shrink_to_smallest_size_that_fits(lengths):
    bins, _, sizes = pack_lengths(
        np.array(lengths), compute_training_costs((8, 16, 32))
    )
    for used, size in zip(np.bincount(bins, lengths)[bins], sizes):
        assert size == min(allowed for allowed in (8, 16, 32) if allowed >= used)


@pytest.mark.parametrize("costs, size", [({8: 10, 16: 18}, 16), ({8: 8, 16: 20}, 8)])
def test_new_bins_use_size_with_lowest_cost_per_token(costs, size):
    assert set(pack_lengths(np.full(8, 4), costs)[2]) == {size}


def test_every_token_is_packed_exactly_once(spark):
    rows = (
        [(n, n * 37 % 150) for n in range(400)]
        + [(7, 9)] * 90
        + [(None, 5), (8, None), (9, -1)]
    )
    lengths_df = table(spark, rows, "doc_id long, n_tokens long, piece string")
    plan = plan_sequences(
        lengths_df, compute_training_costs((16, 32, 64)), shard_pieces=200
    ).collect()
    assert Counter((row.doc_id, row.start, row.n_tokens) for row in plan) == Counter(
        (doc_id, start, min(64, length - start))
        for doc_id, length in rows
        for start in range(0, length or 0, 64)
    )
    sequences = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.n_tokens for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.n_tokens <= row.sequence_length
        sequences[row.sequence_id].append(row)
    capacity = sum(pieces[0].sequence_length for pieces in sequences.values())
    assert sum(row.n_tokens for row in plan) > 0.97 * capacity


def test_pack_documents_preserves_token_counts(spark, tokenizer):
    encode = tokenizer.encoding().encode_ordinary
    expected = Counter()
    actual = Counter()
    for doc_id, text in edge_case_rows():
        expected[doc_id] += len(encode(text or "")) + 1
    for row in pack_documents(
        create_docs_df(spark, edge_case_rows()), tokenizer
    ).collect():
        actual[row.doc_id] += row.n_tokens
    assert actual == expected
    assert pack_documents(create_docs_df(spark, []), tokenizer).collect() == []


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    rows = edge_case_rows() + [(n, random_text(n, n)) for n in range(80)]
    output_dir = tmp_path / "tokens"
    index = write_token_files(
        create_docs_df(spark, rows), str(output_dir), tokenizer, 128, 20_000
    ).collect()
    assert len({entry.shard for entry in index}) > 3

    pieces = defaultdict(list)
    shard_offsets = defaultdict(set)
    for entry in index:
        ids = np.load(output_dir / f"{entry.shard}.input_ids.npy", mmap_mode="r")[
            entry.row
        ]
        positions = np.load(output_dir / f"{entry.shard}.position_ids.npz")[
            "position_ids"
        ][entry.row]
        offsets = entry.cu_seqlens
        assert (
            offsets[-1] == entry.n_tokens
            and (ids[offsets[-1] :] == tokenizer.end_id).all()
        )
        assert list(positions) == [
            n for size in np.diff([*offsets, 128]) for n in range(size)
        ]
        shard_offsets[entry.shard].update(
            entry.row * 128 + offset for offset in [*offsets, 128]
        )
        for doc_id, piece, start, end in zip(
            entry.doc_ids, entry.pieces, offsets, offsets[1:]
        ):
            pieces[doc_id, piece].append(ids[start:end].tolist())
    for shard, offsets in shard_offsets.items():
        assert np.load(output_dir / f"{shard}.cu_seqlens.npy").tolist() == sorted(
            offsets
        )

    decode = tokenizer.encoding().decode
    for doc_id, text in rows:
        ids, piece = [], 0
        while ids[-1:] != [tokenizer.end_id]:
            ids = ids + pieces[doc_id, piece].pop()
            piece = piece + 1
        assert decode(ids[:-1]) == (text or "")
    assert not any(pieces.values())


def test_empty_input_returns_empty_index(spark, tokenizer, tmp_path):
    assert (
        write_token_files(create_docs_df(spark, []), str(tmp_path), tokenizer).collect()
        == []
    )


def test_written_rows_match_brute_force_packing(spark, tokenizer, tmp_path):
    rows = [(n, random_text(n, n % 23)) for n in range(60)]
    encode = tokenizer.encoding().encode_ordinary
    encoded = [encode(text) + [tokenizer.end_id] for _, text in rows]
    pieces = [
        ids[start : start + 32] for ids in encoded for start in range(0, len(ids), 32)
    ]
    pieces.sort(key=len, reverse=True)
    expected = [
        (sum((pieces[index] for index in indices), []) + [tokenizer.end_id] * 32)[:32]
        for _, indices in reference_packing(list(map(len, pieces)), {32: 1})
    ]
    write_token_files(create_docs_df(spark, rows), str(tmp_path), tokenizer, 32)
    assert np.load(tmp_path / "shard-0-0.input_ids.npy").tolist() == expected


def test_token_files_ignore_partitioning_and_spread_duplicates_across_shards(
    spark, tokenizer, tmp_path
):
    docs = create_docs_df(
        spark,
        [(n, random_text(n, n)) for n in range(60)] + [(None, random_text(0, 20))] * 60,
    )

    def write_and_read(name, df):
        index = rows_of(
            write_token_files(df, str(tmp_path / name), tokenizer, 64, 4000)
        )
        return index, {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*.npy")
        }

    index, files = write_and_read("one", docs.coalesce(1))
    assert write_and_read("many", docs.repartition(7)) == (index, files)
    assert len({shard for shard, _, _, doc_ids, *_ in index if None in doc_ids}) > 3


def test_long_whitespace_runs_are_tokenized_losslessly(spark, tokenizer, tmp_path):
    text = "a" + "\n" * 2_000_000 + "b" + " " * 1_100_000 + "c" + "x" * 1_100_000
    docs = create_docs_df(spark, [(1, text)])
    index = (
        write_token_files(docs, str(tmp_path), tokenizer).orderBy("pieces").collect()
    )
    matrix = np.load(tmp_path / "shard-0-0.input_ids.npy")
    ids = np.concatenate(
        [matrix[entry.row, : entry.n_tokens] for entry in index]
    ).tolist()
    assert tokenizer.encoding().decode(ids[:-1]) == text
    assert sum(
        row.n_tokens for row in pack_documents(docs, tokenizer).collect()
    ) == len(ids)


def test_hadoop_uris_are_converted_for_arrow():
    uris = ["s3a://bucket/s3a://x/", "s3n://bucket/x", "hdfs://node:8020/x", "file:/x"]
    expected = ["s3://bucket/s3a://x", "s3://bucket/x", *uris[2:]]
    assert list(map(arrow_address, uris)) == expected
