"""Connected components of 64-bit codes that lie within a small Hamming distance of each other.

The bits are split into m parts, each with a threshold of at least -1. If the thresholds sum to
`max_distance - m + 1`, two matching codes are within the threshold in at least one part (Qin et
al., "GPH: similarity search in Hamming space", 2018). Any split with such thresholds finds every
match, so both are chosen to minimise cost, using statistics over all distinct codes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
    rebatch_by_key,
)
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import Scratch

BITS = 64
# Parts are split into pieces of at most this many bits to build histograms.
_PIECE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 40
_PAIRS_PER_BATCH = 1 << 20

Part = tuple[int, ...]


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions and the probe distance threshold of each part."""

    parts: tuple[Part, ...]
    thresholds: tuple[int, ...]


def _project_bits(codes: np.ndarray, bit_positions: Part) -> np.ndarray:
    """Extract the given bits from each code and pack them into one integer."""
    packed = np.zeros(len(codes), np.int64)
    for shift, bit in enumerate(bit_positions):
        packed |= ((codes >> bit) & 1) << shift
    return packed


def _sum_over_batches(
    codes_df: DataFrame, statistic_fn: Callable, size: int
) -> np.ndarray:
    """Sum the fixed-size vectors that `statistic_fn` returns for each batch of codes."""

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += statistic_fn(batch["code"].to_numpy())
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total[indices]})

    sums_df = (
        codes_df.mapInArrow(sum_partition, "cell long, amount long")
        .groupBy("cell")
        .sum("amount")
    )
    indices, amounts = (column.to_numpy() for column in sums_df.toArrow().columns)
    return np.bincount(indices, amounts, size)


def _bit_correlations(codes_df: DataFrame, num_codes: int) -> np.ndarray:
    def count_cooccurrences(codes: np.ndarray) -> np.ndarray:
        bits = ((codes[:, None] >> np.arange(BITS)) & 1).astype(np.float64)
        return (bits.T @ bits).astype(np.int64).ravel()

    joint_probs = _sum_over_batches(codes_df, count_cooccurrences, BITS * BITS).reshape(
        BITS, BITS
    ) / max(num_codes, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, num_parts: int) -> tuple[Part, ...]:
    """Build equal-sized parts by greedily adding the unassigned bit most correlated with each."""
    off_diagonal = correlations - np.diag(correlations.diagonal())
    unassigned = list(range(len(correlations)))
    parts = []
    for remaining_parts in range(num_parts, 0, -1):
        part = []
        size = len(unassigned) // remaining_parts
        while len(part) < size:
            scores = (
                off_diagonal[np.ix_(unassigned, part)].sum(1)
                if part
                else off_diagonal[np.ix_(unassigned, unassigned)].max(1)
            )
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(tuple(part))
    return tuple(parts)


def _split_into_pieces(part: Part) -> list[Part]:
    return [
        part[start : start + _PIECE_BITS] for start in range(0, len(part), _PIECE_BITS)
    ]


def _distance_distributions(
    codes_df: DataFrame, pieces: list[Part], max_distance: int
) -> dict[Part, np.ndarray]:
    """Return, per piece, the fraction of code pairs at each distance from 0 to `max_distance`."""
    size = 1 << _PIECE_BITS

    def build_histograms(codes: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(_project_bits(codes, p), minlength=size) for p in pieces]
        )

    counts = _sum_over_batches(codes_df, build_histograms, size * len(pieces)).reshape(
        len(pieces), size
    )
    values = np.arange(size, dtype=np.uint16)
    distances = np.bitwise_count(values[:, None] ^ values)
    value_probs = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    distance_probs = [
        ((value_probs @ (distances == distance)) * value_probs).sum(1)
        for distance in range(max_distance + 1)
    ]
    return dict(zip(pieces, np.transpose(distance_probs)))


def allocate_thresholds(
    costs: list[list[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum cost and its thresholds that find every match, by dynamic programming.

    `costs[part][t]` is the cost of threshold t. A threshold of -1 skips the part at no cost.
    """
    best = {0: (0.0, ())}
    for part_costs in costs:
        options = [0.0, *part_costs]
        best = {
            budget: min(
                (
                    cost + options[budget - prev_budget],
                    (*thresholds, budget - prev_budget - 1),
                )
                for prev_budget, (cost, thresholds) in best.items()
                if prev_budget <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best[max_distance + 1]


def plan_probes(codes_df: DataFrame, max_distance: int) -> ProbePlan:
    """Choose the parts and thresholds that minimise probes and estimated candidates per code.

    The estimate assumes that the pieces of a part are independent.
    """
    num_codes = codes_df.count()
    correlations = _bit_correlations(codes_df, num_codes)
    splits = [
        group_bits(correlations, num_parts) for num_parts in range(1, max_distance + 2)
    ]
    pieces = sorted(
        {
            piece
            for parts in splits
            for part in parts
            for piece in _split_into_pieces(part)
        }
    )
    distributions = _distance_distributions(codes_df, pieces, max_distance)

    def estimate_costs(part: Part) -> list[float]:
        distance_probs = reduce(
            np.convolve, (distributions[piece] for piece in _split_into_pieces(part))
        )
        probes = np.cumsum(
            [comb(len(part), distance) / 2 for distance in range(max_distance + 1)]
        )
        candidates = num_codes * np.cumsum(distance_probs)[: max_distance + 1]
        return list(_PROBE_COST * (probes + 0.5) + candidates)

    options = (
        (*allocate_thresholds([estimate_costs(p) for p in parts], max_distance), parts)
        for parts in splits
    )
    _, thresholds, parts = min(options)
    return ProbePlan(parts, thresholds)


def _bucket_rows(codes_df: DataFrame, plan: ProbePlan) -> DataFrame:
    """Emit each code as a member of its bucket and a probe of nearby buckets, for each active part.

    Matches are symmetric, so a code only probes buckets with a smaller key than its own.
    """

    def generate_rows(batches: Batches) -> Batches:
        for batch in batches:
            codes = batch["code"].to_numpy()
            for part_index, (part, threshold) in enumerate(
                zip(plan.parts, plan.thresholds)
            ):
                member_keys = _project_bits(codes, part)
                for distance in range(threshold + 1):
                    for flipped_bits in combinations(
                        np.int64(1) << np.arange(len(part)), distance
                    ):
                        keys = member_keys ^ np.bitwise_or.reduce(
                            flipped_bits or np.int64(0)
                        )
                        mask = keys <= member_keys
                        yield pa.record_batch(
                            {
                                "part": np.full(mask.sum(), part_index, np.int8),
                                "key": keys[mask],
                                "code": codes[mask],
                                "member": np.full(mask.sum(), not distance),
                            }
                        )

    return codes_df.mapInArrow(
        generate_rows, "part byte, key long, code long, member boolean"
    )


def _split_into_tiles(
    bucketed_df: DataFrame, skewed_buckets_df: DataFrame
) -> DataFrame:
    """Split buckets into tiles `(i, j)` that pair member slice i with probe slice j.

    The member slices also serve as the first probe slices, and each pair of them is compared only
    once. A bucket that is not skewed is the single tile (0, 0).
    """
    zero = F.lit(0).cast("long")
    member_slices = F.coalesce("member_slices", zero + 1)
    total_slices = member_slices + F.coalesce("probe_slices", zero)
    salt = F.xxhash64("code")
    member_slice_id = F.pmod(salt, member_slices)
    probe_slice_id = F.coalesce(member_slices + F.pmod(salt, "probe_slices"), zero)

    def make_tile(i: Column, j: Column, is_probe: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), F.lit(is_probe).alias("probing"))

    member_tiles = F.concat(
        F.transform(
            F.sequence(member_slice_id, total_slices - 1),
            lambda j: make_tile(member_slice_id, j, False),
        ),
        F.transform(
            F.sequence(zero, member_slice_id),
            lambda i: make_tile(i, member_slice_id, True),
        ),
    )
    probe_tiles = F.transform(
        F.sequence(zero, member_slices - 1),
        lambda i: make_tile(i, probe_slice_id, True),
    )
    tiles = F.when(F.col("member"), member_tiles).otherwise(probe_tiles)
    return lookup(bucketed_df, skewed_buckets_df, ["part", "key"]).select(
        "part", "key", "code", F.inline(tiles)
    )


def _union_nodes(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in a fully path-compressed union-find forest, in place."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _build_spanning_forest(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Verify each tile's probes against its members and return a spanning forest of the matches."""
    tile_ids, codes, is_probe = (
        np.asarray(tiles[name]) for name in ("tile", "code", "probing")
    )
    nodes, node_indices = np.unique(codes, return_inverse=True)
    tile_indices = np.cumsum(np.append(False, tile_ids[1:] != tile_ids[:-1]))
    members = np.flatnonzero(~is_probe)
    probes = np.flatnonzero(is_probe)
    member_counts = np.bincount(tile_indices[members], minlength=tile_indices[-1] + 1)
    starts = lengths_to_offsets(member_counts)[tile_indices[probes]]
    candidate_counts = member_counts[tile_indices[probes]]
    roots = np.arange(len(nodes))
    for chunk in split_by_weight(candidate_counts, _PAIRS_PER_BATCH):
        left = np.repeat(probes[chunk], candidate_counts[chunk])
        right = members[concat_ranges(starts[chunk], candidate_counts[chunk])]
        is_match = (
            np.bitwise_count((codes[left] ^ codes[right]).view(np.uint64))
            <= max_distance
        )
        _union_nodes(roots, node_indices[left[is_match]], node_indices[right[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def find_hamming_components(
    codes_df: DataFrame, max_distance: int, scratch: Scratch, slice_size: int = 512
) -> DataFrame:
    """Return `(node, component)` for each distinct `code` within `max_distance` bits of another.

    A tile holds about `slice_size` members and as many probes, regardless of bucket skew.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    bucketed_df = _bucket_rows(codes_df, plan_probes(codes_df, max_distance))
    member_count = F.count_if("member")
    probe_count = F.count_if(~F.col("member"))
    skewed_buckets_df = scratch.keep(
        bucketed_df.groupBy("part", "key")
        .agg(
            F.greatest(F.ceil(member_count / slice_size), F.lit(1)).alias(
                "member_slices"
            ),
            F.greatest(F.ceil(probe_count / slice_size), F.lit(1)).alias(
                "probe_slices"
            ),
        )
        .filter("member_slices > 1 OR probe_slices > 1")
    )
    # Tiles whose hashes collide are searched together, which only adds extra candidates.
    tiles_df = _split_into_tiles(bucketed_df, skewed_buckets_df).select(
        F.xxhash64("part", "key", "i", "j").alias("tile"), "code", "probing"
    )
    edges_df = (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: (
                _build_spanning_forest(batch, max_distance)
                for batch in rebatch_by_key(batches, "tile")
            ),
            "a long, b long",
        )
    )
    return connected_components(edges_df, "a", "b", keep=scratch.keep)
