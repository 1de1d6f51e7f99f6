"""One-to-one joins of metric tables and many-to-one lookup joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column

# The Bloom filter has at most 2**20 64-bit words, and each key sets four bits in one word.
_BLOOM_WORD_BITS = 20
_BLOOM_BITS_PER_KEY = 4


def join_metrics(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner join DataFrames that each have one row per key.

    Join keys containing a null never match. DataFrames aggregated on `keys` are already
    co-partitioned, so the joins add no shuffle.
    """
    if not dfs:
        raise ValueError("join_metrics needs at least one table")
    return reduce(lambda left, right: left.join(right, list(keys)), dfs)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one row per key.

    The join is null-safe. `how` is "left", "inner", "left_semi" or "left_anti".

    Adaptive query execution splits skewed partitions, but only if both sides come directly from a
    shuffle and no downstream step relies on the join's partitioning. Joining on a struct of the
    keys ensures both, regardless of surrounding aggregations. Spark still broadcasts the lookup
    table when it is known to be small.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_df = lookup_df.select(F.struct(*keys).alias("_lookup_key"), *value_cols)
    return df.join(keyed_df, F.struct(*keys) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `lookup_df` and rows that cannot.

    Only the first result needs a `lookup`, and rows with equal keys stay together. The Bloom
    filter's broadcast size is bounded regardless of the lookup table's size. The estimated false
    positive rate is 1% at five million keys, and rises beyond that.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        # Equal values of different types have different hashes.
        return df, df.limit(0)
    key_hash = F.xxhash64(*map(as_column, keys))
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probed_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
