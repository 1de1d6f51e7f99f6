"""Fit a noisy-OR model by expectation maximisation (EM), with cues partitioned across the cluster.

Each cue (feature) makes a text toxic with its own probability, and cues compete to explain the
toxic texts. Cues that share a prefix nearly always co-occur, so they form a group that is fitted in
one task. Groups interact only through the total evidence in each toxic text, which is all the
driver holds and is synchronised once per round. Iterations per round roughly double as the
probabilities converge.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import Batches

# Smoothing: the number of extra non-toxic texts that each cue is assumed to have appeared in.
PRIOR_PSEUDOCOUNT = 1.5
# Weight of competing cues' evidence. At 1, a slur that always co-occurs with others would be missed.
COMPETITION_WEIGHT = 0.25
FIRST_CHANCE, FIRST_BACKGROUND = 0.1, 0.01
# Number of EM iterations in each round.
_ITERATION_SCHEDULE = (1, 2, 4, 8, 16, 40, 80)


@dataclass(frozen=True)
class _IterationState:
    """A round's initial state: sorted toxic text keys, their evidence and the background rate."""

    steps: int
    texts: np.ndarray
    evidence: np.ndarray
    background: float


def _estimate_probabilities(
    cue_groups: pa.RecordBatch, rounds: Sequence[_IterationState]
) -> tuple[pa.RecordBatch, ...]:
    """Run the rounds on a batch of cue groups; return cue probabilities and evidence per text.

    Replaying the earlier rounds costs no more than the last round, and avoids storing any state.
    """
    cues = cue_groups["cues"].flatten()
    occurrences = cues.field("found").flatten()
    cue_idx = pc.list_parent_indices(cues.field("found")).to_numpy()
    group_idx = pc.list_parent_indices(cue_groups["cues"]).to_numpy()[cue_idx]
    text_keys, text_idx = np.unique(occurrences.field("text"), return_inverse=True)
    _, group_text_idx = np.unique(
        group_idx * len(text_keys) + text_idx, return_inverse=True
    )
    hits = occurrences.field("hits").to_numpy()
    total_hits = cues.field("hits").to_numpy()

    probabilities = np.full(len(cues), FIRST_CHANCE)
    for state in rounds:
        cue_evidence = -np.log1p(-probabilities)[cue_idx]
        other_group_evidence = state.evidence[np.searchsorted(state.texts, text_keys)][
            text_idx
        ]
        other_group_evidence -= np.bincount(group_text_idx, cue_evidence * hits)[
            group_text_idx
        ]
        for _ in range(state.steps):
            competing_evidence = (
                other_group_evidence
                + np.bincount(group_text_idx, cue_evidence * hits)[group_text_idx]
                - cue_evidence
            )
            weights = -hits / np.expm1(
                np.log1p(-state.background)
                - cue_evidence
                - COMPETITION_WEIGHT * competing_evidence
            )
            probabilities *= np.bincount(cue_idx, weights, len(cues)) / (
                total_hits + PRIOR_PSEUDOCOUNT
            )
            cue_evidence = -np.log1p(-probabilities)[cue_idx]
    evidence = np.bincount(text_idx, -np.log1p(-probabilities)[cue_idx] * hits)
    return (
        pa.record_batch(
            {"cue": cues.field("cue"), "hits": total_hits, "chance": probabilities}
        ),
        pa.record_batch({"text": text_keys, "evidence": evidence}),
    )


def _fit_batches(
    batches: Batches, rounds: Sequence[_IterationState], part: int
) -> Batches:
    return (_estimate_probabilities(cue_groups, rounds)[part] for cue_groups in batches)


def fit_noisy_or(
    cue_groups_df: DataFrame, num_toxic: int, num_texts: int
) -> tuple[DataFrame, float]:
    """Fit the model; return rows of `(cue, hits, chance)` and the background probability.

    The background probability is the probability that a text with no cues is toxic. Each input row
    is a cue group with an array column `cues`. Each element has the `cue`, its `hits` across all
    `num_texts` texts, and an array `found` of its `hits` per `text` key in the `num_toxic` toxic
    texts.
    """
    rounds, background = [], FIRST_BACKGROUND
    for num_iterations in _ITERATION_SCHEDULE:
        compute_evidence = partial(_fit_batches, rounds=tuple(rounds), part=1)
        partial_evidence_df = cue_groups_df.mapInArrow(
            compute_evidence, "text long, evidence double"
        )
        evidence_by_text = (
            partial_evidence_df.groupBy("text")
            .agg(F.sum("evidence"))
            .toArrow()
            .sort_by("text")
        )
        text_keys, evidence = (column.to_numpy() for column in evidence_by_text.columns)
        padded_evidence = np.append(evidence, np.zeros(num_toxic - len(evidence)))
        for _ in range(num_iterations):
            background_posterior = -background / np.expm1(
                np.log1p(-background) - padded_evidence
            )
            background = float(background_posterior.sum() + 0.5) / (num_texts + 1)
        rounds.append(_IterationState(num_iterations, text_keys, evidence, background))
    compute_probabilities = partial(_fit_batches, rounds=rounds, part=0)
    return (
        cue_groups_df.mapInArrow(
            compute_probabilities, "cue string, hits long, chance double"
        ),
        background,
    )
