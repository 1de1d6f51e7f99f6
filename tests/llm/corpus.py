"""Synthetic documents, both typical and edge cases, and simple reference text helpers."""

import hashlib
import random
import re
import string

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

DOCS = "doc_id long, text string"


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random words, deterministic for the given arguments."""
    word_ids = random.Random(str(seed)).choices(range(vocab_size), k=n_words)
    return " ".join(
        "w" + "".join("abcdefghij"[int(digit)] for digit in str(n)) for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer_edge_case_texts() -> st.SearchStrategy[list[str]]:
    """Return a strategy for lists of texts that exercise tokenizers' splitting rules."""
    fragments = [
        *"  \n\t\xa0\x85\x1c'stredvlm7!é東🙂▁",
        "'re",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    text = st.lists(st.sampled_from(fragments) | st.characters(codec="utf-8")).map(
        "".join
    )
    return st.lists(text | st.text("'srel \n!"), max_size=8)


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, non-ASCII and very long texts, a duplicate row and a null id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "Ärger ÜBER 東京 🙂 \x00 <|endoftext|>"),
        (905, random_text(905, 60)),
        (905, random_text(905, 60)),
        (906, "x" * 20_000 + " " + random_text(906, 30_000)),
        (None, random_text(907, 70)),
    ]


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents in three partitions, with extra columns to test for name collisions."""
    colliding_names = (
        "key",
        "rank",
        "spans",
        "version",
        "code",
        "c0",
        "score",
        "n_words",
        "a.b",
    )
    docs = table(spark, rows, DOCS).repartition(3)
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in colliding_names))
