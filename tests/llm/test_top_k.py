import numpy as np
import pytest

from tests.support import rows_of, table
from tillroll.llm import top_k
from tillroll.llm.ball_tree import TopKCandidates, search
from tillroll.llm.top_k import top_k_inner_product

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"
INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_ids, vectors, k):
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(
            (n for n in vectors if n != query_id), key=lambda n: (-scores[n], n)
        )[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


def test_sharded_search_with_ties_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.integers(-3, 4, (400, 4)).astype(float).tolist()))
    vectors |= {n: [3.0, 3.0, 0.0, 1.0] for n in range(400, 600)}
    vectors |= {600: [0.0] * 4, 601: [9.0], 620: []}
    invalid_rows = [
        (640, None),
        (641, [None]),
        (642, [float("nan")]),
        (643, [float("-inf")]),
    ]
    df = table(
        spark,
        [*vectors.items(), *invalid_rows, (None, [9.0]), (0, vectors[0])],
        VECTORS_SCHEMA,
    )
    result_df = top_k_inner_product(
        df.filter("vec_id % 20 = 0"), df, 7, shard_rows=50, block_rows=9
    )
    assert rows_of(result_df) == brute_force_top_k(
        [n for n in vectors if n % 20 == 0], vectors, 7
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    df = table(spark, [(1, [1.0]), (2, [-2.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert rows_of(top_k_inner_product(df, df, 5)) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert rows_of(top_k_inner_product(df, empty_df, 5)) == []
    assert rows_of(top_k_inner_product(empty_df, df, 5)) == []


def test_ball_tree_prunes_most_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(32, 8)), 128, 0) + rng.normal(
        0, 0.02, (4096, 8)
    )
    queries = vectors[::64]
    candidates = TopKCandidates(np.full(64, -np.inf), 5)
    n_computed = search(
        vectors, np.arange(4096), queries, None, candidates, leaf_size=32
    )
    assert (candidates.ids == np.argsort(-queries @ vectors.T, 1)[:, :5]).all()
    assert n_computed < 0.5 * len(queries) * len(vectors)


@pytest.mark.parametrize("large", [2**27, 3 * 10**9])
def test_integer_scores_are_exact_beyond_double_precision(spark, large):
    vectors = {0: [large, 1], 1: [large, 0], 2: [large, 1], 3: [-large, 5]}
    df = table(spark, vectors.items(), INTEGER_VECTORS_SCHEMA)
    assert rows_of(top_k_inner_product(df, df, 3)) == brute_force_top_k(
        vectors, vectors, 3
    )


def test_overflow_raises_only_for_returned_scores(spark):
    vectors = {0: [2**62, 2**62], 1: [2**62, 1 - 2**62], 2: [-(2**62), 0]}
    df = table(spark, vectors.items(), INTEGER_VECTORS_SCHEMA)
    assert rows_of(top_k_inner_product(df.filter("vec_id = 0"), df, 1)) == [
        (0, 1, 1, 2**62)
    ]
    with pytest.raises(Exception, match="does not fit"):
        top_k_inner_product(df.filter("vec_id = 0"), df, 2)


def test_queries_skip_shards_of_other_clusters(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = np.repeat(np.eye(12, dtype=int) * 100, 60, 0) + rng.integers(
        -3, 4, (720, 12)
    )
    vectors = dict(enumerate(points.tolist()))
    probe_counts = []
    search_wave = top_k._search_wave

    def spy_search_wave(candidates, routed_queries, *args):
        probe_counts.append(routed_queries.count())
        return search_wave(candidates, routed_queries, *args)

    monkeypatch.setattr(top_k, "_search_wave", spy_search_wave)
    df = table(spark, vectors.items(), INTEGER_VECTORS_SCHEMA)
    result_df = top_k_inner_product(df.filter("vec_id % 20 = 0"), df, 5, shard_rows=40)
    assert rows_of(result_df) == brute_force_top_k(range(0, 720, 20), vectors, 5)
    assert sum(probe_counts) < 0.2 * 36 * (720 / 40)
