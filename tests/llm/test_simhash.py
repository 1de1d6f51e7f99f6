import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import rows_of, table
from tillroll.llm.hamming import (
    ProbePlan,
    allocate_thresholds,
    group_bits,
    find_hamming_components,
)
from tillroll.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tillroll.sources.scratch import Scratch


def signed(code):
    return code - (code >> 63 << 64)


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in set_bits))


def reference_groups(codes, distance):
    groups = []
    for code in set(codes):
        neighbors = [
            g
            for g in groups
            if any(((code ^ c) % 2**64).bit_count() <= distance for c in g)
        ]
        groups = [g for g in groups if g not in neighbors] + [
            frozenset({code}).union(*neighbors)
        ]
    return groups


def test_fingerprints_match_reference_implementation():
    texts = [text or "" for _, text in edge_case_rows()] + [
        "a B",
        "a b c d",
        "a a a a a b",
    ]
    assert compute_fingerprints(pa.array(texts)).tolist() == list(
        map(plain_fingerprint, texts)
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = [[1, 2, 3, 4], [50, 90, 200, 900], [2, 30, 70, 99]]
    feasible = (t for t in product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1)
    total_costs = {
        t: sum(part_costs[n] for part_costs, n in zip(costs, t) if n >= 0)
        for t in feasible
    }
    assert allocate_thresholds(costs, 3) == (min(total_costs.values()), (3, -1, -1))


def test_correlated_bits_are_grouped_together():
    correlations = np.array(
        [[float(a % 2 == b % 2) for a in range(8)] for b in range(8)]
    )
    assert set(map(frozenset, group_bits(correlations, 2))) == {
        frozenset({0, 2, 4, 6}),
        frozenset({1, 3, 5, 7}),
    }


@pytest.mark.parametrize(
    "distance, mask, thresholds",
    [(3, -1, None), (2, -(2**46), None), (3, -1, (1, 0, 0)), (3, -1, (0, -1, 2))],
)
def test_components_match_brute_force_with_skewed_buckets_and_chains(
    spark, monkeypatch, distance, mask, thresholds
):
    if thresholds:
        forced_plan = ProbePlan(
            tuple(tuple(range(start, 64, 3)) for start in range(3)), thresholds
        )
        monkeypatch.setattr(
            "tillroll.llm.hamming.plan_probes", lambda *args: forced_plan
        )
    rng = random.Random(distance)
    codes = [rng.getrandbits(64) & mask for _ in range(300)]
    for _ in range(700):
        base_code = rng.choice([codes[0], codes[-1], rng.choice(codes)])
        codes.append(
            base_code
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    codes = set(map(signed, codes))
    with Scratch(spark) as scratch:
        codes_df = table(spark, [(code,) for code in codes], "code long")
        assignments = find_hamming_components(
            codes_df, distance, scratch, slice_size=8
        ).collect()
    actual = {
        frozenset(n for n, c in assignments if c == component)
        for _, component in assignments
    }
    assert actual == {
        group for group in reference_groups(codes, distance) if len(group) > 1
    }


def test_groups_match_brute_force_and_deduplication_keeps_one_per_group(spark):
    original = random_text(1, 2000)
    rows = edge_case_rows() + [
        (n, f"{original} {random_text(n, n)}") for n in range(40)
    ]
    rows += [(n, random_text(n % 5, 80).upper()) for n in range(100, 130)]
    codes = [
        (doc_id, plain_fingerprint(text)) for doc_id, text in rows if doc_id is not None
    ]
    canonical_ids = {
        code: min(doc_id for doc_id, doc_code in codes if doc_code in group)
        for group in reference_groups([code for _, code in codes], 3)
        for code in group
    }
    docs = create_docs_df(spark, rows)
    assert rows_of(find_near_duplicate_groups(docs)) == sorted(
        (n, c, canonical_ids[c]) for n, c in codes
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in rows_of(deduplicated_df)] == [
        None,
        *sorted(set(canonical_ids.values())),
    ]
