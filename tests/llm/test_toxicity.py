import random
import re
import zlib
from collections import Counter
from itertools import product
from math import expm1, log1p, prod

import pyarrow as pa
import pytest

from tests.llm.corpus import create_docs_df, edge_case_rows, random_text
from tests.support import rows_of, table
from tillroll.llm.character_model import EDGE, code_points_to_symbols
from tillroll.llm.deobfuscation import deobfuscate
from tillroll.llm.lattices import Lattice
from tillroll.llm.noisy_or import (
    FIRST_BACKGROUND,
    FIRST_CHANCE,
    PRIOR_PSEUDOCOUNT,
    COMPETITION_WEIGHT,
)
from tillroll.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    deobfuscate_texts,
    score_toxicity,
    train_toxicity_model,
)
from tillroll.llm.viterbi import find_best_arcs
from tillroll.sources.tables import read_table

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic examples and deliberately obfuscated spellings of them.
INSULTS = ("idiot", "loser", "stupid")
OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "you l0$er!": "you loser!",
    "S T U P I D": "stupid",
    "i.d.i.o.t": "idiot",
    "stuuuuupid": "stupid",
    "a l-o-s-3-r here": "a loser here",
    "st*pid": "stupid",
    "ok, i d 1 o t.": "ok, idiot.",
    "an id-iot": "an idiot",
    "stu pid": "stupid",
    "l  o  s  e  r": "loser",
    "1d 10t": "idiot",
    "st up id": "stupid",
    "id\u200biot": "idiot",
    "lo0o0oser": "loser",
    "s t u p i d l o s e r": "stupid loser",
}


@pytest.fixture(scope="module")
def model(spark):
    suffixes = [INSULTS[n % 3] if n % 4 == 0 else "hello" for n in range(400)]
    rows = [
        (n, f"{random_text(n, 30, 300)} {suffix}") for n, suffix in enumerate(suffixes)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (900, 0),
    ]
    return train_toxicity_model(
        create_docs_df(spark, rows + edge_case_rows()),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    expected = OBFUSCATED_TEXTS | {
        text: text for text in ("hello in 2024, for $15.", "a b", "", "é ñ")
    }
    restored = deobfuscate_texts(
        create_docs_df(spark, list(enumerate(expected))), model.characters
    )
    assert dict(restored.select("text", "restored").collect()) == expected


def test_viterbi_finds_min_cost_lattice_path(model):
    lattice = Lattice.of(
        pa.array(["1d10t", "h3lll0", "w a-b", "x", "$tuup1d!!", "é1éé", "lo s*r"])
    )
    symbols = code_points_to_symbols(lattice.letters)

    def path_cost(arcs):
        state = 0
        total = sum(lattice.costs[arc] for arc in arcs)
        for symbol in [
            symbols[arc] for arc in arcs for _ in range(lattice.copies[arc])
        ] + [EDGE]:
            total += model.characters.costs[state, symbol]
            state = model.characters.following[state, symbol]
        return total

    best_arcs = find_best_arcs(lattice, model.characters)
    candidate_arcs = list(map(range, lattice.first_arc, lattice.first_arc[1:]))
    for span in map(slice, lattice.first_mark, lattice.first_mark[1:]):
        assert path_cost(best_arcs[span]) == pytest.approx(
            min(map(path_cost, product(*candidate_arcs[span])))
        )


def test_long_spans_are_decoded_as_one_sequence(model):
    # Synthetic insults: continuously letter-spaced, elongated, and split by a long separator run.
    texts = [
        " ".join("".join(INSULTS) * 200),
        "idi" + "o" * 2_000_000 + "t",
        f"id{'.-' * 999}iot",
    ]
    restored = deobfuscate(pa.array(texts), model.characters).to_pylist()
    assert restored == [" ".join(INSULTS * 200), "idiot", "idiot"]


def test_detects_single_obfuscated_word_in_long_text(spark, model):
    toxic = [
        (n, f"{random_text(n, 3000, 300)} {text} so")
        for n, text in enumerate(OBFUSCATED_TEXTS)
    ]
    docs = create_docs_df(spark, toxic + edge_case_rows())
    scores = rows_of(score_toxicity(docs, model).select("doc_id", "score"))
    assert all(0 <= score <= 1 for _, score in scores) and len(scores) == docs.count()
    assert [n for n, score in scores if score >= 0.7] == list(range(len(toxic)))
    assert rows_of(drop_toxic(docs, model)) == rows_of(
        create_docs_df(spark, edge_case_rows())
    )


def test_single_separator_or_doubled_letter_causes_no_misclassification(spark, model):
    # Synthetic insults, deliberately misspelled or joined to another word, and benign lookalikes.
    toxic = [
        "id-iot",
        "lo.ser",
        "stu_pid",
        "idiiot",
        "looser",
        "you-idiot",
        "so.stupid",
    ]
    clean = ["well-known", "hello-hello", "e.g. a.b", "snake_case", "coffee"]
    rows = [
        (n, f"{random_text(n, 30, 300)} {word} so")
        for n, word in enumerate(toxic + clean)
    ]
    filtered_df = drop_toxic(create_docs_df(spark, rows), model)
    assert rows_of(filtered_df.select("doc_id", "text")) == rows[len(toxic) :]


def plain_cues(text):
    words = set(text.split())
    stems = (
        word[:length] for word in words for length in range(4, 9) if len(word) > length
    )
    return Counter([*stems, *(f"{word} " for word in words)])


def fit_reference_model(texts, labels):
    """Fit the noisy-OR cue and background probabilities, updating all cues simultaneously."""
    toxic_doc_cues = [plain_cues(text) for text, label in zip(texts, labels) if label]
    total_counts = sum(map(plain_cues, texts), Counter())
    toxic_counts = sum(toxic_doc_cues, Counter())
    frequent_cues = [
        cue
        for cue, count in Counter(c for cues in toxic_doc_cues for c in cues).items()
        if count > 1
    ]
    probs = {
        c: FIRST_CHANCE
        for c in frequent_cues
        if toxic_counts[c] / total_counts[c] > len(toxic_doc_cues) / len(texts)
    }
    background = FIRST_BACKGROUND
    for _ in range(151):
        cue_weights, background_count = Counter(), 0.5
        for cues in toxic_doc_cues:
            log_complements = {cue: log1p(-probs[cue]) for cue in cues if cue in probs}
            base_log = log1p(-background)
            total_log = sum(log_complements[cue] * cues[cue] for cue in log_complements)
            background_count -= background / expm1(base_log + total_log)
            for cue, cue_log in log_complements.items():
                cue_weights[cue] -= cues[cue] / expm1(
                    base_log + cue_log + COMPETITION_WEIGHT * (total_log - cue_log)
                )
        probs = {
            c: prob * cue_weights[c] / (total_counts[c] + PRIOR_PSEUDOCOUNT)
            for c, prob in probs.items()
        }
        background = background_count / (len(texts) + 1)
    return probs, background


def test_fit_and_scores_match_brute_force(spark):
    rng = random.Random(0)
    labels = [rng.random() < 0.3 for _ in range(300)]
    insults = [
        rng.sample(INSULTS, rng.choice([1, 2] if y else [0] * 20 + [1])) for y in labels
    ]
    texts = [
        " ".join([random_text(n, 20, 300), *doc_insults])
        for n, doc_insults in enumerate(insults)
    ]
    docs = create_docs_df(spark, list(enumerate(texts)))
    fitted = train_toxicity_model(
        docs, table(spark, enumerate(map(int, labels)), LABELS_SCHEMA)
    )
    probs, background = fit_reference_model(texts, labels)
    assert dict.fromkeys(probs, 0) | fitted.cues == pytest.approx(probs, abs=0.005)
    assert fitted.background == pytest.approx(background, abs=0.001)
    for row in deobfuscate_texts(
        score_toxicity(docs, fitted), fitted.characters
    ).collect():
        cues = plain_cues(row.restored)
        non_toxic_prob = prod(
            (1 - fitted.cues.get(cue, 0)) ** hits for cue, hits in cues.items()
        )
        odds = (
            (1 / non_toxic_prob - 1) * 2 / (1 + len(row.restored) / fitted.usual_bytes)
        )
        assert row.score == pytest.approx(1 - (1 - fitted.background) / (1 + odds))


def test_cue_vocabulary_size_is_not_capped(spark):
    # Synthetic slurs, each of which makes two texts toxic.
    slurs = [
        "".join(letters) for letters in product("bcdfghjklm", "aeiouy", repeat=2)
    ] * 2
    slurs = [slur + suffix for slur in slurs for suffix in ("", "nosity", "ravery")]
    rows = list(
        enumerate(f"{slur} {n}" for n, slur in enumerate(slurs + ["hello"] * 25_000))
    )
    labels = table(spark, [(n, int(n < len(slurs))) for n, _ in rows], LABELS_SCHEMA)
    cues = train_toxicity_model(create_docs_df(spark, rows), labels).cues
    assert len(cues) > 2**15 and all(
        f"{slur} " in cues for slur in slurs if len(slur) > 4
    )


def test_recall_per_obfuscation_on_held_out_texts(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.1"), n) for n in ("documents", "labels")
    )
    fitted = train_toxicity_model(docs, labels.filter("crc32(string(doc_id)) % 3 != 1"))
    toxic = (
        docs.join(labels.filter("toxic = 1"), "doc_id")
        .select("doc_id", "text")
        .collect()
    )
    texts = [text for doc_id, text in toxic if zlib.crc32(b"%d" % doc_id) % 3 == 1]
    cue_pattern = re.compile(
        rf"(?i)\b(?:{'|'.join(c.strip() for c in fitted.cues if c[-1] == ' ')})\b"
    )
    rng = random.Random(0)

    def insert_filler(word, filler):
        position = rng.randrange(1, len(word))
        return word[:position] + filler.format(word[position]) + word[position:]

    # Obfuscation strategies to apply to the learned words.
    obfuscators = {
        "none": str,
        "leetspeak": lambda word: word.translate(str.maketrans("oieast", "013457")),
        "stretched": lambda word: insert_filler(word, "{0}" * rng.randint(2, 9)),
        "doubled letter": lambda word: insert_filler(word, "{}"),
        "inner space": lambda word: insert_filler(word, " "),
        "inner sign": lambda word: insert_filler(word, rng.choice("-._/")),
        "spaced": " ".join,
        "double spaced": "  ".join,
        "dotted": ".".join,
        "spaced leetspeak": lambda word: " ".join(obfuscators["leetspeak"](word)),
    }
    recall = {}
    for name, obfuscate in obfuscators.items():
        obfuscated = [
            cue_pattern.sub(lambda match: obfuscate(match[0]), text) for text in texts
        ]
        recall[name] = (fitted.scores(pa.array(obfuscated))[0] >= THRESHOLD).mean()
    print(f"recall on {len(texts)} texts: {recall}")
    assert min(recall.values()) >= 0.9


def test_stem_counts_once_per_distinct_inflection(model):
    single_stem_model = ToxicityModel(
        model.characters, {"dolt": 0.5}, background=0, usual_bytes=17
    )
    # Synthetic insults, each exactly `usual_bytes` long.
    texts = [
        "dolts hello hello",
        "dolts dolts dolts",
        "dolts dolty hello",
        "dolts dolty dolta",
    ]
    (scores,) = single_stem_model.scores(pa.array(texts))
    assert scores.tolist() == pytest.approx([0.5, 0.5, 0.75, 0.875])


def test_model_trained_without_labels_rejects_nothing(spark):
    model = train_toxicity_model(
        create_docs_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    scored = score_toxicity(create_docs_df(spark, edge_case_rows()), model)
    assert rows_of(scored.select("score").distinct()) == [(0.5,)]


def test_scoring_overwrites_only_score_column(spark, model):
    docs = create_docs_df(spark, edge_case_rows())
    scored = score_toxicity(docs, model)
    assert dict(scored.dtypes) == dict(docs.dtypes) | {"score": "double"}
    assert rows_of(scored.drop("score")) == rows_of(docs.drop("score"))
