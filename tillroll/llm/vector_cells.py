"""Cluster vectors into cells of similar direction and norm, with bounding balls to bound scores.

Centroids are fitted on a bounded sample and only affect how much is pruned. Exact results depend
on the radii, which are computed over all vectors.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ball_tree import TOLERANCE
from tillroll.llm.batches import (
    Batches,
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tillroll.sources.scratch import Scratch

# Vectors sampled per cell, and the cap on the total number of sampled components (32 MB).
_SAMPLED_PER_CELL = 16
_SAMPLED_COMPONENTS = 1 << 22
_MAX_CELLS = 4096
_BATCH_ROWS = 1024


def to_padded_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert a vector column to a zero-padded matrix with one row per vector."""
    values, rows = flatten_list_column(column)
    matrix = np.zeros((len(column), width), values.dtype)
    matrix[rows, np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows]] = (
        values
    )
    return matrix


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(i, _BATCH_ROWS) for i in range(0, len(batch), _BATCH_ROWS)
        )


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Pick well-separated seeds with k-means++ and return the mean of each seed's cluster."""
    squared_norms = (sample**2).sum(1)
    rng = np.random.default_rng(0)
    distances = np.full(len(sample), np.inf)
    labels = np.zeros(len(sample), np.int64)
    for cell in range(num_cells):
        seed = np.argmax(distances / rng.exponential(size=len(sample)))
        seed_distances = squared_norms - 2 * sample @ sample[seed] + squared_norms[seed]
        labels[seed_distances < distances], distances = cell, np.minimum(
            distances, seed_distances
        )
    return np.array([sample[labels == cell].mean(0) for cell in np.unique(labels)])


@dataclass(frozen=True)
class CellIndex:
    """Bounding ball and maximum norm of each cell.

    Cell `c` owns the shards from `first_shard[c]` up to, but excluding, `first_shard[c + 1]`.
    """

    centres: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    first_shard: np.ndarray

    def route(self, batches: Batches, wave: range) -> Batches:
        """Add the `shards` each query should search in this wave, dropping queries with none.

        Shards are ranked by the query's dot product with their centroid, and `wave` is a range of
        those ranks. A shard is pruned if no vector in its cell can reach the query's minimum
        score, `floor`.
        """
        for queries in _split_batches(batches):
            vectors = to_padded_matrix(queries["vector"], self.centres.shape[1]).astype(
                np.float64
            )
            scores = vectors @ self.centres.T
            norms = np.linalg.norm(vectors, axis=1)[:, None]
            upper_bounds = np.minimum(scores + norms * self.radii, norms * self.norms)
            min_scores = (
                queries["floor"]
                .cast(pa.float64(), safe=False)
                .fill_null(-np.inf)
                .to_numpy()
            )

            order = np.argsort(-scores, axis=1, kind="stable")
            sizes = np.diff(self.first_shard)[order]
            first_rank = sizes.cumsum(1) - sizes
            low, high = (
                (rank - first_rank).clip(0, sizes) for rank in (wave.start, wave.stop)
            )
            counts = (high - low) * (
                np.take_along_axis(upper_bounds, order, 1) >= min_scores[:, None]
            )
            shards = concat_ranges(
                (self.first_shard[order] + low).ravel(), counts.ravel()
            )
            routed = queries.append_column(
                "shards", to_list_array(shards, lengths_to_offsets(counts.sum(1)))
            )
            yield routed.filter(counts.any(1))


def _assign_cells(batches: Batches, centres: np.ndarray) -> Batches:
    for batch in _split_batches(batches):
        vectors = to_padded_matrix(batch["vector"], centres.shape[1]).astype(np.float64)
        cell = ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)
        distance, norm = (
            np.linalg.norm(x, axis=1) for x in (vectors - centres[cell], vectors)
        )
        names = ["id", "vector", "cell", "offset", "norm"]
        yield pa.record_batch(
            [batch["id"], batch["vector"], cell, distance, norm], names
        )


def shard_by_cell(
    vectors: DataFrame, num_rows: int, width: int, rows_per_shard: int, scratch: Scratch
) -> tuple[DataFrame, CellIndex]:
    """Add a `shard` column to a non-empty DataFrame of `num_rows` (`id`, `vector`) rows.

    Each cell is hash-partitioned by id into shards of up to roughly `rows_per_shard` rows, so
    duplicate vectors do not cause skew. Also returns the cell index used to route queries.
    """
    max_cells = min(_MAX_CELLS, ceil(_SAMPLED_COMPONENTS / (_SAMPLED_PER_CELL * width)))
    num_cells = min(ceil(2 * num_rows / rows_per_shard), max_cells)
    sample = (
        vectors.orderBy(F.xxhash64("id")).limit(_SAMPLED_PER_CELL * num_cells).toArrow()
    )
    centres = _fit_centroids(
        to_padded_matrix(sample["vector"].combine_chunks(), width).astype(float),
        num_cells,
    )
    schema = f"{vectors.schema.toDDL()}, cell long, offset double, norm double"
    assigned = scratch.keep(
        vectors.mapInArrow(partial(_assign_cells, centres=centres), schema)
    )

    radii, norms, sizes = np.zeros((3, len(centres)))
    cell_stats = assigned.groupBy("cell").agg(
        F.max("offset"), F.max("norm"), F.count("id")
    )
    for cell, *stats in cell_stats.collect():
        radii[cell], norms[cell], sizes[cell] = stats
    radii += TOLERANCE * (radii + np.linalg.norm(centres, axis=1))
    first_shard = lengths_to_offsets(np.ceil(sizes / rows_per_shard).astype(np.int64))

    start, stop = (F.lit(first_shard)[F.col("cell") + step] for step in (0, 1))
    shard = (start + F.pmod(F.xxhash64("id"), stop - start)).alias("shard")
    cell_index = CellIndex(centres, radii, norms * (1 + TOLERANCE), first_shard)
    return assigned.select("id", "vector", shard), cell_index
