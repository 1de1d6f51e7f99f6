"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

For a word w following a context with counts c(w), total count T and discounts D:

    p(w) = (c(w) - D(c(w))) / T + (sum of all D(c)) / T * p(w after the shorter context)

The highest order uses occurrence counts. Lower orders use continuation counts (the number of
distinct preceding words), except for n-grams that start a text. Unigrams back off to a uniform
distribution over the vocabulary plus one unknown token. Nothing is pruned. N-grams are keyed by a
64-bit hash, so with n of them a lookup hits a collision with probability n / 2^64.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.array_files import resolve_uri
from tillroll.llm.batches import as_id_column, split_batches, as_text_column
from tillroll.llm.hash_tables import (
    COUNTS_SCHEMA,
    KEYS_PER_BATCH,
    HashTable,
    find_runs,
    pack_counts,
    unpack_counts,
    unpack_keys,
)
from tillroll.llm.ngram_blocks import Block, Blocks, Load
from tillroll.llm.ngram_counts import (
    COUNT,
    OCCURRENCES,
    OFTEN,
    TOTAL,
    count_ngrams_of_order,
    get_table_width,
)
from tillroll.llm.words import to_binary_array
from tillroll.sources.filesystem import Folder
from tillroll.sources.scratch import Scratch, materialise

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_METADATA_FILE = "model.json"

_REQUEST_SCHEMA = "block long, order long, shard long, keys binary"
_RESPONSE_SCHEMA = f"block long, order long, shard long, {COUNTS_SCHEMA}"
_SCORE_SCHEMA = """doc_id long, n_tokens long, n_known long,
    base_score double, score double, perplexity double"""


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count."""
    if not (n1 and n2 and n3 and n4):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class NgramOrderStats:
    """The shard count, total count and counts of counts (1, 2, 3, 4, 5+) of one n-gram order."""

    shards: int
    total: int
    frequencies: list[int]


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a stored model, with `levels` from unigrams up. The arrays stay in storage."""

    address: str
    train_tokens: int
    levels: list[NgramOrderStats]

    @property
    def orders(self) -> range:
        """The n-gram orders in the model."""
        return range(1, len(self.levels) + 1)

    def table(self, order: int) -> HashTable:
        """Return the count table for the given order."""
        return _get_order_table(
            self.address, order, len(self.levels), self.levels[order - 1].shards
        )


def _get_order_table(
    address: str, order: int, max_order: int, num_shards: int
) -> HashTable:
    return HashTable(
        f"{address}/order-{order}", num_shards, get_table_width(order, max_order)
    )


def train_language_model(
    docs_df: DataFrame,
    model_dir: str,
    order: int = 3,
    text_column: str = "text",
    shard_ngrams: int = 500_000,
    passes: int = 3,
    shard_requests: int = 2_000_000,
) -> LanguageModel:
    """Count all n-grams up to `order` and write the model to a new directory on shared storage.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. Null
    and empty texts count as just the end token, and duplicate rows are counted every time. Other
    columns are ignored. Empty input gives a model that treats every token as unknown. Each text is
    processed whole, using about 30 times its size in memory.

    A shard holds at most about `shard_ngrams` distinct n-grams, which bounds task memory, and
    receives about `shard_requests` keys across all blocks, which bounds task duration. Each order
    is counted in up to `passes` passes, so only one pass's shuffle files exist at a time. None of
    these three settings affects the results.
    """
    spark = docs_df.sparkSession
    if min(order, passes) < 1:
        raise ValueError("the order and the passes are at least 1")
    if Folder(spark, model_dir).exists(_METADATA_FILE):
        raise FileExistsError(f"{model_dir} holds a model already")
    address = resolve_uri(spark, model_dir)
    levels = []
    continuations = None
    with Scratch(spark) as scratch:
        texts_df = docs_df.select(F.lit(0).alias("doc_id"), as_text_column(text_column))
        blocks = Blocks.stage(texts_df, scratch, sketched_orders=order)
        loads = blocks.loads()
        for current_order in range(order, 0, -1):
            num_shards = loads.get(current_order, Load()).shards(
                shard_ngrams, shard_requests
            )
            table = _get_order_table(address, current_order, order, num_shards)
            continuations, stats = count_ngrams_of_order(
                blocks, continuations, table, current_order, passes, scratch
            )
            occurrences, total, *frequencies = stats
            levels.insert(0, NgramOrderStats(table.shards, total, frequencies))

    metadata = {"train_tokens": occurrences, "levels": list(map(asdict, levels))}
    Folder(spark, model_dir).create_text(_METADATA_FILE, json.dumps(metadata))
    return LanguageModel(address, occurrences, levels)


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model written by `train_language_model`, even if its directory has been moved."""
    metadata = json.loads(Folder(spark, model_dir).read_text(_METADATA_FILE))
    levels = [NgramOrderStats(**level) for level in metadata["levels"]]
    return LanguageModel(
        resolve_uri(spark, model_dir), metadata["train_tokens"], levels
    )


def _compute_interpolation_weights(
    context_stats: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's weights for the discounted count and the lower-order probability."""
    total, n1, n2, n3_plus = context_stats.T
    scale = 1 / np.maximum(total, 1)
    discount_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
    return scale * (total > 0), np.where(total > 0, discount_mass * scale, 1)


def _score_block(
    block: Block, responses: pa.RecordBatch, model: LanguageModel, smoothing: float
) -> pa.RecordBatch:
    n1, n2, *higher_frequencies = model.levels[0].frequencies
    vocab_size = n1 + n2 + sum(higher_frequencies) + 1
    probs = np.full(len(block.tokens), 1 / vocab_size)
    context_stats = np.array([[model.levels[0].total, n1, n2, sum(higher_frequencies)]])
    context_indices = 0
    for order, level in enumerate(model.levels, 1):
        order_responses = responses.filter(pc.equal(responses["order"], order)).sort_by(
            "shard"
        )
        counts, (_, ngram_indices) = unpack_counts(
            order_responses, model.table(order).width
        ), block.distinct(order)
        if order == 1:
            occurrences = counts[:, OCCURRENCES]
            base_log_probs = np.log10(
                (occurrences + smoothing)
                / (model.train_tokens + smoothing * vocab_size)
            )
            token_metrics = {
                "n_known": np.sign(occurrences).take(ngram_indices),
                "base_score": base_log_probs.take(ngram_indices),
            }
        discounts = np.array([0, *estimate_discounts(*level.frequencies[:4])])
        discounted_counts = counts[:, COUNT] - discounts.take(
            counts[:, COUNT], mode="clip"
        )
        scale, backoff = _compute_interpolation_weights(context_stats, discounts)
        probs *= backoff.take(context_indices)
        probs += discounted_counts.take(ngram_indices) * scale.take(context_indices)
        context_stats = counts[:, TOTAL : OFTEN + 1]
        context_indices = np.roll(ngram_indices, 1)

    token_metrics["score"] = np.log10(probs)
    starts = block.first[:-1]
    n_tokens = np.diff(block.first) - 1
    for values in token_metrics.values():
        values[starts] = 0
    doc_metrics = {
        name: np.add.reduceat(values, starts) for name, values in token_metrics.items()
    }
    perplexity = 10 ** (-doc_metrics["score"] / n_tokens)
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "n_tokens": n_tokens,
            **doc_metrics,
            "perplexity": perplexity,
        }
    )


def _estimate_tasks_per_shard(
    blocks: Blocks, model: LanguageModel, max_requests: int
) -> list[int]:
    """Return, per order, the tasks per shard needed to cap each at about `max_requests` lookups."""
    loads = blocks.loads()
    return [
        ceil(loads.get(order, Load()).sent / (level.shards * max_requests))
        for order, level in enumerate(model.levels, 1)
    ]


def _score_blocks(
    blocks: Blocks, model: LanguageModel, smoothing: float, tasks_per_shard: list[int]
) -> DataFrame:
    address = blocks.address

    def build_requests(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = Block.fetch(address, key[0].as_py())
        for order in model.orders:
            keys, _ = find_runs(np.sort(block.occurring(order)))
            shards, offsets = model.table(order).by_shard(keys)
            routing_columns = {
                "block": pa.repeat(key[0], len(shards)),
                "order": np.full(len(shards), order),
            }
            yield pa.record_batch(
                routing_columns
                | {"shard": shards, "keys": to_binary_array(keys, offsets)}
            )

    def lookup_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup = model.table(key[0].as_py()).map_shard(key[1].as_py())
        for requests in split_batches(batches, "keys", 8 * KEYS_PER_BATCH):
            keys, offsets = unpack_keys(requests)
            routing_columns = {
                name: requests[name] for name in ("block", "order", "shard")
            }
            yield pa.record_batch(routing_columns | pack_counts(lookup(keys), offsets))

    def score_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = Block.fetch(address, key[0].as_py())
        yield _score_block(block, pa.concat_batches(batches), model, smoothing)

    requests_df = blocks.grouped(blocks.listing.select("block")).applyInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    salt = F.pmod(F.xxhash64("block"), F.lit(tasks_per_shard)[F.col("order") - 1])
    grouped_requests = requests_df.withColumn("reader", salt).groupBy(
        "order", "shard", "reader"
    )
    responses_df = grouped_requests.applyInArrow(lookup_counts, _RESPONSE_SCHEMA)
    return blocks.grouped(responses_df).applyInArrow(score_group, _SCORE_SCHEMA)


def score_texts(
    docs_df: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    passes: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_requests: int = 2_000_000,
) -> DataFrame:
    """Return each row's `doc_id`, `score` (log10 probability of the whole text) and `perplexity`.

    Also returns `n_tokens`, `n_known` and `base_score`, a baseline log10 probability under a
    unigram model with additive `smoothing`. A null or empty text is scored as just the end token.
    Duplicate rows and rows with a null id are scored like any other, other columns are ignored,
    and empty input returns no rows. Each text uses about 30 times its size in memory.

    Texts are scored in up to `passes` passes, so only one pass's shuffle files exist at a time.
    Each pass salts a shard's lookups into groups of about `shard_requests`, which map the shard
    separately, so even a single-shard model is read across the whole cluster. Neither setting
    affects the results.
    """
    texts_df = docs_df.select(as_id_column(id_column), as_text_column(text_column))
    with Scratch(docs_df.sparkSession) as scratch:
        blocks = Blocks.stage(texts_df, scratch, sketched_orders=len(model.levels))
        block_subsets = blocks.divided(passes)
        tasks_per_shard = _estimate_tasks_per_shard(
            blocks, model, shard_requests * len(block_subsets)
        )
        scored_dfs = [
            materialise(_score_blocks(subset, model, smoothing, tasks_per_shard))
            for subset in block_subsets
        ]
    return reduce(DataFrame.union, scored_dfs)
