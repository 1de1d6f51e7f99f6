"""Toxicity scoring of deobfuscated text.

The classifier is a noisy-OR model: each cue (a word or word prefix) independently makes a text
toxic with its own probability, and a prefix counts once for each of its inflections in the text.
During fitting, cues compete to explain the toxic texts, which explains away harmless words that
merely co-occur. Long texts are more likely to contain a cue by chance, so the cue odds are
discounted by text length: enough to suppress a weak cue, but not a clear slur. The stronger cues
are the words that writers obfuscate, so they form the lexicon of the character model used for
deobfuscation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    add_columns,
    map_chunks,
    to_numpy_mask,
    run_starts,
    unique_column_name,
)
from tillroll.llm.character_model import CharacterModel, train_character_model
from tillroll.llm.deobfuscation import deobfuscate
from tillroll.llm.noisy_or import fit_noisy_or
from tillroll.llm.sampling import sample_labelled_texts
from tillroll.llm.words import LETTERS, Words, build_byte_class_table
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import Scratch

THRESHOLD = 0.7

_LETTER_CLASSES = build_byte_class_table(LETTERS)
_STEM_LENGTHS = range(4, 9)
# Fitting drives a harmless cue's probability towards 0; values up to this cutoff are treated as 0.
_MIN_CUE_PROBABILITY = 1e-4
_MIN_DEOBFUSCATION_PROBABILITY = 0.1


def _extract_cues(
    texts: pa.StringArray, vocabulary: pa.StringArray | None = None
) -> tuple:
    """Return the cue vocabulary and sorted (text index, cue index, hit count) triples as arrays.

    A cue is either a word followed by a space, or a stem (a proper prefix of a word). Each distinct
    matching word in a text counts as one hit. If `vocabulary` is given, it is used as is and other
    cues are ignored.
    """
    words = Words.of(texts, _LETTER_CLASSES)
    unique_words, word_ids = words.vocabulary()
    word_lengths = pc.utf8_length(unique_words)
    stems = (
        pc.if_else(
            pc.greater(word_lengths, length),
            pc.utf8_slice_codeunits(unique_words, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    )
    forms = pa.concat_arrays(
        [pc.binary_join_element_wise(unique_words, "", " "), *stems]
    )
    vocabulary = pc.unique(forms).drop_null() if vocabulary is None else vocabulary
    cue_lookup = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    cue_lookup = cue_lookup.reshape(1 + len(_STEM_LENGTHS), len(unique_words))

    def count_pairs(rows: np.ndarray, items: np.ndarray, n_items: int) -> tuple:
        pairs = np.sort(rows * n_items + items)
        starts = run_starts(pairs)
        return *np.divmod(pairs[starts], max(n_items, 1)), np.diff(
            starts, append=len(pairs)
        )

    has_cue = (cue_lookup >= 0).any(0)[word_ids]
    rows, matched_words, _ = count_pairs(
        words.rows()[has_cue], word_ids[has_cue], len(unique_words)
    )
    rows, cue_ids = np.tile(rows, len(cue_lookup)), cue_lookup[:, matched_words].ravel()
    return vocabulary, *count_pairs(
        rows[cue_ids >= 0], cue_ids[cue_ids >= 0], len(vocabulary)
    )


def _count_cues(chunk: pa.RecordBatch) -> dict:
    cues, rows, cue_ids, hits = _extract_cues(chunk["text"])
    is_toxic = to_numpy_mask(chunk["label"])[rows]
    return {
        "cue": cues,
        "hits": np.bincount(cue_ids, hits, len(cues)).astype(np.int64),
        "toxic": np.bincount(cue_ids, hits * is_toxic, len(cues)).astype(np.int64),
        "toxic_texts": np.bincount(cue_ids[is_toxic], minlength=len(cues)),
    }


def _extract_cue_hits(chunk: pa.RecordBatch) -> dict:
    cues, rows, cue_ids, hits = _extract_cues(chunk["text"])
    return {"cue": cues.take(cue_ids), "text": chunk["key"].take(rows), "hits": hits}


def _build_cue_families(texts: DataFrame, base_rate: float) -> DataFrame:
    """Group candidate cues by prefix, in the input format of `fit_noisy_or`.

    A candidate occurs in at least two toxic texts and has a toxic hit rate above `base_rate`.
    """
    counts = map_chunks(
        texts, _count_cues, "cue string, hits long, toxic long, toxic_texts long"
    )
    counts = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    is_candidate = (F.col("toxic_texts") >= 2) & (
        F.col("toxic") / F.col("hits") > base_rate
    )
    candidates = counts.filter(is_candidate).select("cue", F.col("hits").alias("seen"))
    hits = map_chunks(
        texts.filter("label"), _extract_cue_hits, "cue string, text long, hits long"
    )
    cues = (
        lookup(hits, candidates, ["cue"], "inner")
        .groupBy("cue", "seen")
        .agg(F.collect_list(F.struct("text", "hits")).alias("found"))
    )
    cue_struct = F.struct("cue", F.col("seen").alias("hits"), "found")
    by_prefix = cues.groupBy(F.substring("cue", 1, _STEM_LENGTHS[0]))
    return by_prefix.agg(F.collect_list(cue_struct).alias("cues")).select("cues")


@dataclass(frozen=True)
class ToxicityModel:
    """A character model with per-cue toxicity probabilities and a background (no-cue) probability."""

    characters: CharacterModel
    cues: dict[str, float]
    background: float
    usual_bytes: float = 1.0

    def scores(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Compute the `score` column for a batch of texts."""
        vocabulary = pa.array(list(self.cues), pa.string())
        deobfuscated = deobfuscate(texts, self.characters)
        _, rows, cue_ids, hits = _extract_cues(deobfuscated, vocabulary)
        evidence = -np.log1p(-np.array(list(self.cues.values())))[cue_ids] * hits
        odds = np.expm1(np.bincount(rows, evidence, len(texts)).clip(max=100))
        odds *= 2 / (1 + pc.binary_length(deobfuscated).to_numpy() / self.usual_bytes)
        return [1 - (1 - self.background) / (1 + odds)]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_labelled: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train the character model on all texts and fit cues on at most `max_labelled` labelled ones.

    `labels` contains `id_column` and `label_column`, where 1 means toxic; see
    `sample_labelled_texts`. Duplicate texts count once. Unless both classes are present, the model
    has no cues and every text scores the smoothed fraction of toxic labels, or 0.5 if there are no
    labels. All cues are fitted in Spark. The driver collects one number per sampled toxic text and,
    at the end, the cues with non-negligible probability.
    """
    character_model = train_character_model(docs, text_column)

    def deobfuscate_chunk(chunk: pa.RecordBatch) -> dict:
        text = deobfuscate(chunk["text"], character_model)
        word_counts = Words.of(text, _LETTER_CLASSES).counts
        return {
            "key": chunk["key"],
            "label": chunk["label"],
            "words": word_counts,
            "text": text,
        }

    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_texts(
            docs, labels, label_column, max_labelled, scratch, id_column, text_column
        )
        deduplicated = sample.groupBy("text").agg(F.max("label").alias("label"))
        keyed = deduplicated.withColumn("key", F.xxhash64("text"))
        schema = "key long, label boolean, words long, text string"
        texts = scratch.keep(map_chunks(keyed, deobfuscate_chunk, schema))
        geomean_bytes = F.exp(F.avg(F.log1p(F.octet_length("text"))))
        stats = texts.agg(
            F.count("label"), F.count_if("label"), F.sum("words"), geomean_bytes
        ).first()
        n_texts, n_toxic, n_words, typical_bytes = stats
        if not 0 < n_toxic < n_texts:
            return ToxicityModel(character_model, {}, (n_toxic + 0.5) / (n_texts + 1))
        families = scratch.keep(_build_cue_families(texts, n_toxic / n_texts))
        fitted, background = fit_noisy_or(families, n_toxic, n_texts)
        cues = sorted(fitted.filter(F.col("chance") > _MIN_CUE_PROBABILITY).collect())

    lexicon = {
        cue: hits / n_words
        for cue, hits, prob in cues
        if prob >= _MIN_DEOBFUSCATION_PROBABILITY
    }
    cue_probs = {cue: prob for cue, _, prob in cues}
    return ToxicityModel(
        character_model.with_lexicon(lexicon), cue_probs, background, typical_bytes
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based only on each row's full text, without a shuffle.

    Null and empty texts get the model's background probability. All rows are kept, including
    duplicates, and empty input returns no rows. An existing `score` column is replaced. A long text
    uses about 30x its size in memory, and a span that could be a single obfuscated word costs one
    search step per character.
    """
    return add_columns(docs, text_column, lambda: model.scores, "score double")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below `threshold`, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    scored = add_columns(docs, text_column, lambda: model.scores, f"{score_col} double")
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace `restored`: the lower-cased, deobfuscated text, or empty for a null text."""

    def deobfuscate_batch(texts: pa.StringArray) -> list[pa.StringArray]:
        return [deobfuscate(texts, model)]

    return add_columns(docs, text_column, lambda: deobfuscate_batch, "restored string")
