import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import create_docs_df, edge_case_rows
from tests.support import rows_of, table
from tillroll.llm import spelling
from tillroll.llm.spelling import group_spellings, extract_words

COUNTS_SCHEMA = "word string, times long, n string, block string"


def is_within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def brute_force_corrections(counts, ratio=10):
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    best = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other), default=None)
        for w in neighbors
    }
    corrections = {
        w: candidate
        for w, candidate in best.items()
        if candidate and counts[candidate] >= ratio * counts[w]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


@pytest.mark.parametrize("block_letters", [4, 1 << 14])
def test_dense_vocabulary_matches_brute_force_for_any_block_size(spark, block_letters):
    rng = random.Random(block_letters)
    words = [
        "".join(rng.choices("abé", [3, 2, 1], k=rng.randint(1, 9))) for _ in range(1200)
    ]
    # Add a block spanning several machine words, with non-BMP, NUL and space characters.
    words += [
        "prefix" + "".join(rng.choices("x\0 ａ𐐨", k=rng.randint(3, 4)))
        for _ in range(500)
    ]
    counts = {word: 3 ** rng.randrange(9) for word in words}
    counts_df = table(spark, counts.items(), COUNTS_SCHEMA)
    result_df = group_spellings(counts_df, 1, 1, 3, block_letters, count_column="times")
    assert rows_of(result_df) == brute_force_corrections(counts, ratio=3)


def test_long_correction_chain_resolves_to_root(spark):
    counts = {"z" * step + "a" * (18 - step): 2 * 10**step for step in range(18)}
    result_df = group_spellings(
        table(spark, counts.items(), COUNTS_SCHEMA), count_column="times"
    )
    assert rows_of(result_df) == brute_force_corrections(counts)
    assert result_df.select("root").distinct().count() == 1


def test_common_prefix_does_not_skew_block_sizes(spark):
    words = table(
        spark, [(f"sameprefix{n:04d}", 2) for n in range(3000)], "word string, n long"
    )
    block_sizes = spelling._build_blocks(words, 256).groupBy("block").count()
    assert max(size for _, size in rows_of(block_sizes)) <= 128


def test_groups_spellings_from_edge_case_documents(spark):
    long_word = "x" * 20_000
    # Synthetic misspellings: one frequent, one too rare and one too short.
    texts = [
        "Separate, " * 20,
        "seperate SEPERATE separete",
        "seprat " * 2,
        f"{long_word} {long_word}y " * 2,
    ]
    occurrences = extract_words(
        create_docs_df(spark, edge_case_rows() + list(enumerate(texts)))
    )
    counts = Counter({"separate": 20, "seperate": 2, long_word: 3, f"{long_word}y": 2})
    result_df = group_spellings(
        occurrences.union(table(spark, [(None,)] * 3, "word string"))
    )
    assert rows_of(result_df) == brute_force_corrections(counts)
