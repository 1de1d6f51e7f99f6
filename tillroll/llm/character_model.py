"""A character-level language model, represented as a weighted automaton for Viterbi search.

The base model uses character trigrams. A lexicon adds the true frequencies of words that trigrams
underestimate; within a lexicon entry, the state encodes the full word prefix.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.batches import Batches, chunk_batches, as_text_column
from tillroll.llm.words import to_code_points, replace_non_ascii_punctuation

# The alphabet is a word boundary symbol, a to z, and 64 buckets for non-ASCII characters.
EDGE, SYMBOLS = 0, 91
_CODE_POINT_TO_SYMBOL = np.concatenate(
    [np.zeros(ord("a")), np.arange(1, 27), np.zeros(5), np.arange(27, 91)]
)


def code_points_to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map the code points of text from `normalize_texts` to model symbols."""
    return _CODE_POINT_TO_SYMBOL.astype(np.int32).take(
        np.minimum(code_points, 128 + (code_points & 63))
    )


def normalize_texts(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase texts and replace non-ASCII characters other than letters, marks and digits."""
    return pc.utf8_lower(replace_non_ascii_punctuation(texts))


def _trigram_states() -> np.ndarray:
    """Build the trigram transition table, where each state encodes a word's last two symbols."""
    transitions = np.arange(SYMBOLS**2)[:, None] % SYMBOLS * SYMBOLS + np.arange(
        SYMBOLS
    )
    transitions[:, EDGE] = 0
    return transitions.astype(np.int32)


@dataclass(frozen=True)
class CharacterModel:
    """Cost (in nats) and next-state tables, indexed by state and symbol. Words start in state 0."""

    costs: np.ndarray
    following: np.ndarray = field(default_factory=_trigram_states)
    lexicon: tuple[str, ...] = ()

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from trigram counts, with Witten-Bell interpolation of lower orders."""
        trigrams = counts.reshape((SYMBOLS,) * 3).astype(np.float64)
        # Treat words as independent by marginalizing out the context before a word boundary.
        trigrams[:, EDGE] = trigrams[:, EDGE].sum(0)
        trigrams[:, EDGE, EDGE] = 0
        probs = np.full(SYMBOLS, 1 / SYMBOLS)
        bigrams = np.vstack([trigrams[0, :1], trigrams[:, 1:].sum(0)])
        for ngram_counts in (bigrams.sum(0), bigrams, trigrams):
            num_distinct = np.maximum((ngram_counts > 0).sum(-1, keepdims=True), 1)
            probs = (ngram_counts + num_distinct * probs) / (
                ngram_counts.sum(-1, keepdims=True) + num_distinct
            )
        costs = -np.log(probs).reshape(-1, SYMBOLS)
        costs[0, EDGE] = 0
        return cls(costs.astype(np.float32))

    def with_lexicon(self, frequencies: Mapping[str, float]) -> "CharacterModel":
        """Mix lexicon entries into a trigram model, weighted by their relative word frequencies.

        An entry ending in a space is a whole word. Any other is a stem, after which the model falls
        back to trigrams.
        """
        stem_mass = defaultdict(float)
        branch_mass = defaultdict(lambda: np.zeros(SYMBOLS))
        for entry, frequency in frequencies.items():
            symbols = tuple(
                code_points_to_symbols(np.array(list(map(ord, entry)))).tolist()
            )
            stem_mass[symbols] += frequency
            for length, symbol in enumerate(symbols):
                branch_mass[symbols[:length]][symbol] += frequency
        prefixes = sorted(
            {*branch_mass, *(stem for stem in stem_mass if stem[-1] != EDGE)} - {()}
        )
        states = {(): 0} | {
            prefix: n for n, prefix in enumerate(prefixes, len(self.costs))
        }
        backoff_states = [
            (0, *prefix)[-2] * SYMBOLS + prefix[-1] for prefix in prefixes
        ]
        costs, transitions = (
            np.vstack([t, t[backoff_states]]) for t in (self.costs, self.following)
        )

        # Probability mass of words that start with each prefix and symbol, then follow trigrams.
        backoff_mass = {}
        for prefix, state in states.items():
            incoming_mass = (
                backoff_mass[prefix[:-1]][prefix[-1]] + stem_mass[prefix]
                if prefix
                else 1.0
            )
            backoff_mass[prefix] = incoming_mass * np.exp(
                -costs[state].astype(np.float64)
            )
            total_mass = incoming_mass + branch_mass[prefix].sum()
            costs[state] = -np.log(
                (backoff_mass[prefix] + branch_mass[prefix]).clip(1e-300) / total_mass
            )
            if prefix:
                transitions[states[prefix[:-1]], prefix[-1]] = state
        return CharacterModel(costs, transitions, tuple(frequencies))


def _count_trigrams(batches: Batches) -> Batches:
    counts = np.zeros(SYMBOLS**3, np.int64)
    for chunk in chunk_batches(batches):
        code_points, offsets = to_code_points(normalize_texts(chunk["text"]))
        symbols = np.insert(
            code_points_to_symbols(code_points), np.repeat(offsets, 2), EDGE
        )
        trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        counts += np.bincount(trigrams, minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch({"trigram": observed, "count": counts[observed]})


def train_character_model(docs: DataFrame, text_column: str = "text") -> CharacterModel:
    """Train a character trigram model on all texts. The fixed alphabet caps its size at 6 MB."""
    texts = docs.select(as_text_column(text_column))
    partition_counts = texts.mapInArrow(_count_trigrams, "trigram long, count long")
    total_counts = partition_counts.groupBy("trigram").sum("count").toArrow()
    trigrams, counts = (column.to_numpy() for column in total_counts.columns)
    return CharacterModel.from_counts(np.bincount(trigrams, counts, SYMBOLS**3))
