"""Connected components by iterative graph contraction.

Each iteration assigns the nodes new pseudo-random ranks and merges every node into the
minimum-rank node it is known to be connected to. Merging into a neighbour alone shrinks the graph
by a constant factor in expectation, so even a long path takes a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Each task also
runs union-find on its local edges, which saves most iterations once the graph is small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.sources.scratch import CheckpointFn, Scratch, materialise

# Approximate number of edges a task holds in memory at once (about 200 MB).
EDGES_PER_CHUNK = 1_000_000


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_df.filter(F.col("a") != F.col("b")).distinct()


def _choose_merge_targets(
    edges: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    """Return each node's merge target for this iteration."""

    def find_local_roots(chunk: pa.Table) -> pa.RecordBatch:
        """Map each node to the minimum-rank node reachable through the chunk's edges."""
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        ranks = np.concatenate([chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()])
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices])
        a, b = np.split(np.argsort(rank_order)[node_indices], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes[rank_order], "target": nodes[rank_order][root]}
        )

    def find_merge_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            while num_rows >= edges_per_chunk:
                table = pa.Table.from_batches(buffer)
                yield find_local_roots(table[:edges_per_chunk])
                buffer = table[edges_per_chunk:].to_batches()
                num_rows = num_rows - edges_per_chunk
        if num_rows:
            yield find_local_roots(pa.Table.from_batches(buffer))

    ranked_df = edges.withColumns(
        {
            f"rank_{endpoint}": F.xxhash64(F.lit(iteration), endpoint)
            for endpoint in "ab"
        }
    )
    best_target = F.min_by("target", F.xxhash64(F.lit(iteration), "target")).alias(
        "target"
    )
    return (
        ranked_df.mapInArrow(find_merge_candidates, "node bigint, target bigint")
        .groupBy("node")
        .agg(best_target)
    )


def _relabel(df: DataFrame, column: str, targets_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmatched nodes unchanged."""
    lookup_df = targets_df.select(
        F.col("node").alias(column), F.col("target").alias("_new")
    )
    joined_df = lookup(df, lookup_df, [column])
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_new")


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    edges_per_chunk: int = EDGES_PER_CHUNK,
    keep: CheckpointFn = materialise,
) -> DataFrame:
    """Return one `(node, component)` row for each integer node connected to another node.

    The component ID is an arbitrary member node. Edges with a null endpoint are ignored.
    Each iteration is checkpointed to shared storage, so losing an executor recomputes only part of
    one iteration. `keep` checkpoints the result; pass `scratch.keep` for an intermediate result.
    """
    typed_edges = edges.select(
        *(F.col(endpoint).cast("bigint") for endpoint in (src_col, dst_col))
    ).toDF("a", "b")
    with Scratch(edges.sparkSession) as scratch:
        remaining_edges = scratch.keep(_normalise_edges(typed_edges))
        merge_history = []
        while not merge_history or not remaining_edges.isEmpty():
            targets_df = scratch.keep(
                _choose_merge_targets(
                    remaining_edges, len(merge_history), edges_per_chunk
                )
            )
            merge_history.append(targets_df)
            contracted_edges = _relabel(
                _relabel(remaining_edges, "a", targets_df), "b", targets_df
            )
            remaining_edges = scratch.keep(_normalise_edges(contracted_edges))

        labels_df = merge_history.pop()
        for targets_df in reversed(merge_history):
            labels_df = _relabel(targets_df, "target", labels_df)
        return keep(labels_df.withColumnRenamed("target", "component"))
