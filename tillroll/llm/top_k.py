"""Exact top-k inner product search over shards of similar candidates.

Each query searches its most promising shard first, then the others in waves of increasing size.
After each wave, the query's k-th score becomes a lower bound: shards whose bounding ball cannot
reach that score are skipped, and within a shard the bound prunes the ball tree from the start.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.functions.columns import find_field, quoted
from tillroll.llm.ball_tree import GREATEST, LEAST, TopKCandidates, search
from tillroll.llm.batches import as_id_column
from tillroll.llm.vector_cells import to_padded_matrix, shard_by_cell
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import Scratch, materialise

_BATCH_GROWTH_FACTOR = 8


def _clean_vectors(
    df: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    """Drop nulls and non-finite vectors, then deduplicate by id, keeping the greatest vector."""
    vector = F.col(quoted(vector_column)).cast(f"array<{number}>").alias("vector")
    rows = df.select(as_id_column(id_column, "id"), vector).dropna()
    is_finite = F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x * 1.0) < float("inf"))
    )
    return rows.filter(is_finite).groupBy("id").agg(F.max("vector").alias("vector"))


def _search_shard(
    shard: pa.Table, block: pa.Table, width: int, k: int, exclude_self: bool
) -> pa.Table:
    vectors, queries = (
        to_padded_matrix(t["vector"].combine_chunks(), width) for t in (shard, block)
    )
    query_ids = block["id"].to_numpy()
    min_score = -np.inf if vectors.dtype.kind == "f" else LEAST
    top_k = TopKCandidates(block["floor"].fill_null(min_score).to_numpy(), k)
    if len(shard) and len(block):
        excluded_ids = query_ids if exclude_self else None
        search(vectors, shard["id"].to_numpy(), queries, excluded_ids, top_k)
    query_rows, _ = slots = np.nonzero(top_k.filled)
    return pa.table(
        {
            "query_id": query_ids[query_rows],
            "vec_id": top_k.ids[slots],
            "score": top_k.scores[slots],
        }
    )


def _search_wave(
    offered: DataFrame,
    visitors: DataFrame,
    block_rows: int,
    searcher: partial,
    scratch: Scratch,
) -> DataFrame:
    """Search each shard with the queries routed to it. Shards with no queries are not shuffled."""
    n_blocks = F.ceil(F.count("id") / block_rows).alias("blocks")
    block_counts = scratch.keep(visitors.groupBy("shard").agg(n_blocks))
    n_partitions = 2 * (block_counts.agg(F.sum("blocks")).first()[0] or 1)
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    shards, queries = (
        lookup(rows, block_counts, ["shard"], "inner")
        .withColumn("block", block)
        .drop("blocks")
        .repartition(n_partitions, "shard", "block")
        .groupBy("shard", "block")
        for rows, block in (
            (offered, all_blocks),
            (visitors, F.pmod(F.xxhash64("id"), "blocks")),
        )
    )
    schema = f"query_id long, vec_id long, score {visitors.schema['floor'].dataType.simpleString()}"
    return shards.cogroup(queries).applyInArrow(
        lambda shard, block: searcher(shard, block), schema
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _fail_on_overflow(ranked: DataFrame) -> DataFrame:
    message = F.format_string("a score of query %d does not fit 64 bits", "query_id")
    overflow_check = F.when(
        F.col("score").isin(LEAST, GREATEST), F.raise_error(message)
    )
    return ranked.withColumn("score", overflow_check.otherwise(F.col("score")))


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: `query_id`, `rank`, `vec_id`, `score`.

    Ties are broken by the smaller id. With `exclude_self`, a query skips the candidate with its own
    id. Rows with a null id or vector, or a null or non-finite component, are dropped. Duplicate ids
    keep only their greatest vector, and shorter vectors are zero-padded. Other columns are ignored,
    and the result is empty if either input is empty.

    If both inputs have integer vectors, scores are exact bigints, and an error is raised if a
    returned score reaches the bigint limits. Otherwise scores are doubles. Each task holds about
    `shard_rows` candidates and `block_rows` of the queries routed to them.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    types = (
        find_field(df, vector_column).dataType.elementType
        for df in (queries, candidates)
    )
    numeric_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in types) else "double"
    )
    with Scratch(candidates.sparkSession) as scratch:
        query_df = scratch.keep(
            _clean_vectors(queries, id_column, vector_column, numeric_type)
        )
        candidate_df = scratch.keep(
            _clean_vectors(candidates, id_column, vector_column, numeric_type)
        )
        combined = candidate_df.withColumn("offered", F.lit(1)).unionByName(
            query_df, allowMissingColumns=True
        )
        n_candidates, width = combined.selectExpr(
            "count(offered)", "greatest(max(size(vector)), 1)"
        ).first()
        placeholder_exprs = (
            "id query_id",
            "0 rank",
            "id vec_id",
            f"CAST(0 AS {numeric_type}) score",
        )
        top_k = query_df.limit(0).selectExpr(*placeholder_exprs)
        if not n_candidates:
            return materialise(top_k)

        candidate_df, cells = shard_by_cell(
            candidate_df, n_candidates, width, shard_rows, scratch
        )
        searcher = partial(_search_shard, width=width, k=k, exclude_self=exclude_self)
        wave = range(1)
        while wave:
            lower_bounds = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            with_bounds = lookup(query_df, lower_bounds, ["id"])
            schema = f"{with_bounds.schema.toDDL()}, shards array<long>"
            routed = scratch.keep(
                with_bounds.mapInArrow(partial(cells.route, wave=wave), schema)
            )
            shard_queries = routed.withColumn("shard", F.explode("shards")).drop(
                "shards"
            )
            hits = _search_wave(
                candidate_df, shard_queries, block_rows, searcher, scratch
            )
            top_k = _rank_top_k(top_k.drop("rank").unionByName(hits), k)
            if wave := range(
                wave.stop, min(cells.first_shard[-1], wave.stop * _BATCH_GROWTH_FACTOR)
            ):
                top_k = scratch.keep(top_k)
        return materialise(
            _fail_on_overflow(top_k) if numeric_type == "long" else top_k
        )
