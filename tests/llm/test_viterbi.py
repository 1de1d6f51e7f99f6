import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import random_text
from tillroll.llm import viterbi
from tillroll.llm.character_model import (
    EDGE,
    SYMBOLS,
    CharacterModel,
    code_points_to_symbols,
)
from tillroll.llm.lattices import Lattice


@pytest.fixture(scope="module")
def model():
    symbols = code_points_to_symbols(
        np.array(list(map(ord, f"  {random_text(0, 3000).lower()} ")))
    )
    trigrams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    trigram_model = CharacterModel.from_counts(
        np.bincount(trigrams, minlength=SYMBOLS**3)
    )
    return trigram_model.with_lexicon({"idiot ": 0.01, "loser": 0.01, "aa ": 0.3})


def apply_arc(lattice, model, state, cost, arc):
    symbol = code_points_to_symbols(lattice.letters[arc])
    for _ in range(lattice.copies[arc]):
        state, cost = model.following[state, symbol], cost + float(
            model.costs[state, symbol]
        )
    return state, cost + lattice.costs[arc]


def reference_min_cost(lattice, model, candidate_arcs):
    """Return a span's minimum path cost in one forward pass over each position's candidate arcs."""
    costs = {0: 0.0}
    for arcs in candidate_arcs:
        transitions = [
            apply_arc(lattice, model, *node, arc)
            for node in costs.items()
            for arc in arcs
        ]
        costs = dict(sorted(transitions, reverse=True))
    return min(cost + float(model.costs[state, EDGE]) for state, cost in costs.items())


@pytest.mark.parametrize("piece_marks", [1, 2, 7, 32, 1000])
def test_finds_global_min_cost_path_for_any_chunk_size(model, piece_marks):
    # Synthetic obfuscated words, random characters, and periodic spans whose best path depends on the start state.
    rng = random.Random(piece_marks)
    texts = ["x", "1d10t", " ".join("idiotloser" * 4), " ".join("a" * 41), "1l" * 40]
    texts += [f"w{''.join(rng.choices('idotlsera10$3 .*', k=70))}a" for _ in range(20)]
    lattice = Lattice.of(pa.array(texts))
    best_arcs = viterbi.find_best_arcs(lattice, model, piece_marks)
    candidate_arcs = list(map(range, lattice.first_arc, lattice.first_arc[1:]))
    assert all(
        arc in arcs
        for arc, arcs in zip(best_arcs.tolist(), candidate_arcs, strict=True)
    )
    for span in map(slice, lattice.first_mark, lattice.first_mark[1:]):
        expected = reference_min_cost(lattice, model, candidate_arcs[span])
        assert reference_min_cost(
            lattice, model, best_arcs[span, None]
        ) == pytest.approx(expected, abs=1e-6)


def test_empty_lattice_returns_no_arcs(model):
    assert (
        viterbi.find_best_arcs(Lattice.of(pa.array([], pa.string())), model).tolist()
        == []
    )


def test_long_span_decodes_in_far_fewer_steps_than_positions(model, monkeypatch):
    steps, original_cheapest = [], viterbi._cheapest

    def spy_cheapest(keys, costs):
        steps.append(len(keys))
        return original_cheapest(keys, costs)

    monkeypatch.setattr(viterbi, "_cheapest", spy_cheapest)
    blob = base64.b64encode(random.Random(0).randbytes(150_000)).decode().lower()
    lattice = Lattice.of(pa.array([f"a{blob}a"]))
    assert (
        len(viterbi.find_best_arcs(lattice, model))
        == lattice.first_mark[-1]
        > 100 * len(steps)
    )
