"""Pack documents into training sequences of several lengths with variable-size best-fit packing."""

from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    chunk_batches,
    as_id_column,
    lengths_to_offsets,
    as_text_column,
)
from tillroll.llm.best_fit import best_fit_decreasing
from tillroll.llm.tokenizer import Tokenizer
from tillroll.sources.scratch import Scratch, materialise

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENT_SCHEMA = """doc_id long, piece long, start long, n_tokens long,
    sequence_id long, offset long, sequence_length long"""


def compute_training_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_weight: float = 1 / 50_000,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens, as a sum of fixed, linear and quadratic terms."""
    return {
        length: overhead + length + attention_weight * length**2 for length in lengths
    }


def pack_lengths(
    lengths: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return each piece's bin, offset and final bin size. `lengths` must be sorted descending.

    A new bin gets the size with the lowest cost per expected token, counting its first piece and
    the remaining pieces that could fit alongside it. After packing, each bin is resized to the
    cheapest size that holds its contents.
    """
    sizes = np.array(sorted(costs))
    size_costs = np.array([costs[size] for size in sizes], np.float64)
    cumulative_lengths = lengths_to_offsets(lengths[::-1])
    ascending_lengths = lengths[::-1]

    def choose_bin_size(index: int) -> int:
        free_space = sizes - lengths[index]
        num_fitting = np.searchsorted(ascending_lengths, free_space, "right").clip(
            max=len(lengths) - index - 1
        )
        expected_tokens = lengths[index] + np.minimum(
            free_space.clip(0), cumulative_lengths[num_fitting]
        )
        return int(
            sizes[
                np.where(free_space >= 0, size_costs / expected_tokens, np.inf).argmin()
            ]
        )

    bins, offsets = best_fit_decreasing(lengths, int(sizes[-1]), choose_bin_size)
    bin_loads = np.bincount(bins, lengths)
    final_sizes = sizes[
        np.where(sizes >= bin_loads[:, None], size_costs, np.inf).argmin(1)
    ]
    return bins, offsets, final_sizes[bins]


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    bins, offsets, sizes = pack_lengths(pieces["n_tokens"].to_numpy(), costs)
    columns = {name: pieces[name] for name in ("doc_id", "piece", "start", "n_tokens")}
    columns["sequence_id"] = (pieces["shard"].to_numpy() << 32) + bins
    return pa.table(columns | {"offset": offsets, "sequence_length": sizes})


def plan_sequences(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 20_000,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign every token of every document to a sequence with one of the lengths in `costs`.

    A document is split only if it exceeds the maximum length. Returns one row per piece: `doc_id`,
    the zero-based `piece`, its `start` in the document, `n_tokens`, `sequence_id`, its `offset` in
    the sequence and the `sequence_length`. Pieces are hash-partitioned into shards of about
    `shard_pieces`, which are packed independently. Duplicate rows are each packed and are hashed
    separately. Rows with a null id are packed under a null id; rows without a positive length are
    dropped. Ties in piece length are broken by id. `lengths_df` is scanned twice.
    """
    costs = compute_training_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("the permitted lengths must be positive")
    max_length, length = max(costs), F.col("length")
    docs_df = lengths_df.select(
        as_id_column(id_column), as_id_column(length_column, "length")
    ).filter(length > 0)
    last_piece = ((length - 1) / max_length).cast("long")
    num_shards = max(
        1, ceil((docs_df.agg(F.sum(last_piece + 1)).first()[0] or 0) / shard_pieces)
    )
    start = F.col("piece") * max_length
    zero = F.lit(0).cast("long")
    pieces_df = (
        docs_df.groupBy("doc_id", "length")
        .count()
        .withColumn("copy", F.explode(F.sequence(zero + 1, "count")))
        .withColumn("piece", F.explode(F.sequence(zero, last_piece)))
        .select(
            F.pmod(
                F.xxhash64("doc_id", "length", "copy", "piece"), F.lit(num_shards)
            ).alias("shard"),
            "doc_id",
            "piece",
            start.alias("start"),
            F.least(length - start, F.lit(max_length)).alias("n_tokens"),
        )
    )
    by_shard = pieces_df.repartition(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, costs), _PLACEMENT_SCHEMA
    )


def _count_tokens(batches: Batches, tokenizer: Tokenizer) -> Batches:
    encode = tokenizer.encoder()
    for chunk in chunk_batches(batches):
        counts = np.array([len(ids) for ids in encode(chunk["text"])], np.int64)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "n_tokens": counts})


def pack_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise the documents and pack them with `plan_sequences`.

    Each document includes an end token; a null text has only that token. Other columns are
    ignored, and empty input returns no rows. Each text is tokenised in one piece, which takes about
    20 times its size in memory.
    """
    texts_df = docs_df.select(as_id_column(id_column), as_text_column(text_column))
    count_tokens = partial(_count_tokens, tokenizer=tokenizer)
    with Scratch(docs_df.sparkSession) as scratch:
        lengths_df = scratch.keep(
            texts_df.mapInArrow(count_tokens, "doc_id long, n_tokens long")
        )
        return materialise(plan_sequences(lengths_df, costs))
