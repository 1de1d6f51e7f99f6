"""Distribution drift between each weekly batch of staged orders and the stored baseline.

Drift is the population stability index (PSI): the sum over bins of (p - q) * ln(p / q), where p is a
bin's share of the batch and q its share of the baseline. Every bin gets a pseudocount of 0.5.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import to_utc_date, week_start
from tillroll.functions.measures import coalesce_zero, row_count
from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import exact_quantiles
from tillroll.schema import MONEY
from tillroll.sources.orders import cast_orders
from tillroll.sources.scratch import leaves_only_result, materialise

CATEGORICAL_COLUMNS = ("order_type", "order_shop", "order_source", "payment_source")
NUMERIC_COLUMNS = ("order_revenue", "order_size")

_PSEUDOCOUNT = 0.5
_BIN_KEYS = ["column_name", "bin"]


def ingestion_week() -> Column:
    """Return the Monday of the UTC week in which a staged row was received."""
    return week_start(to_utc_date("received_at")).alias("week_start")


def _compute_deciles(baseline: DataFrame) -> dict[str, list]:
    numeric_values = baseline.select(
        *(F.col(name).cast(MONEY) for name in NUMERIC_COLUMNS)
    )
    unpivoted = numeric_values.unpivot(
        [], list(NUMERIC_COLUMNS), "column_name", "value"
    )
    fractions = {f"tenth_{k}": Fraction(k, 10) for k in range(1, 10)}
    decile_rows = exact_quantiles(
        unpivoted, ["column_name"], "value", fractions
    ).collect()
    bin_edges = {
        row.column_name: sorted({row[name] for name in fractions})
        for row in decile_rows
    }
    return {name: bin_edges.get(name, []) for name in NUMERIC_COLUMNS}


def _count_bins(
    orders: DataFrame, keys: Sequence[str], bin_edges: dict[str, list]
) -> DataFrame:
    """Count rows per column and bin. Categories are binned by value, numbers by edges exceeded."""

    def assign_bin(name: str) -> Column:
        bin_index = sum(
            ((F.col(name) > edge).cast("int") for edge in bin_edges[name]), F.lit(0)
        )
        return F.when(F.col(name).isNotNull(), bin_index).cast("string").alias(name)

    binned = orders.select(
        *keys, *CATEGORICAL_COLUMNS, *map(assign_bin, NUMERIC_COLUMNS)
    )
    unpivoted = binned.unpivot(
        list(keys), [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS], *_BIN_KEYS
    )
    return unpivoted.groupBy(*keys, *_BIN_KEYS).agg(row_count().alias("rows"))


@leaves_only_result
def delivery_drift(staged: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the PSI (`drift`) per ingestion week (`week_start`) and `column_name`.

    Nulls have their own bin. Categorical columns have one bin per baseline value and one for unseen
    values; numeric columns use right-inclusive bins at the baseline's distinct deciles. Cardinality
    is unbounded: bins absent from a batch are never enumerated, as their terms derive from totals.
    """
    bin_edges = _compute_deciles(baseline)
    baseline_counts = materialise(_count_bins(baseline, [], bin_edges))
    smoothed_count = F.col("rows") + _PSEUDOCOUNT
    totals = baseline_counts.groupBy("column_name").agg(
        F.count("bin"),
        F.sum("rows"),
        F.sum(F.log(2 * smoothed_count)),
        F.sum(smoothed_count * F.log(2 * smoothed_count)),
    )
    totals = {name: tuple(stats) for name, *stats in totals.collect()}
    columns = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
    baseline_stats = {name: totals.get(name, (0, 0, 0.0, 0.0)) for name in columns}
    num_bins = {
        name: 2
        + (len(bin_edges[name]) if name in bin_edges else baseline_stats[name][0])
        for name in columns
    }

    def lookup_by_column(values: dict[str, float]) -> Column:
        pairs = (
            F.lit(item)
            for name, value in values.items()
            for item in (name, float(value))
        )
        return F.create_map(*pairs)[F.col("column_name")]

    batch_counts = _count_bins(
        cast_orders(staged).select("*", ingestion_week()), ["week_start"], bin_edges
    )
    joined = lookup(
        batch_counts, baseline_counts.withColumnRenamed("rows", "known_rows"), _BIN_KEYS
    )
    is_unseen = F.col("known_rows").isNull() & F.col("bin").isNotNull()
    is_unseen &= F.col("column_name").isin(*CATEGORICAL_COLUMNS)
    observed_bins = joined.groupBy(
        "week_start",
        "column_name",
        is_unseen.alias("other"),
        F.when(~is_unseen, F.col("bin")),
    ).agg(
        F.sum("rows").alias("rows"),
        coalesce_zero(F.max("known_rows")).alias("known_rows"),
    )

    # With smoothed bin counts a (batch) and b (baseline), PSI is sum(a * ln(a/b)) / sum(a) minus
    # sum(b * ln(a/b)) / sum(b). Both sums assume an empty batch, then adjust for the observed bins.
    a = smoothed_count
    b = F.col("known_rows") + _PSEUDOCOUNT
    adjustments = observed_bins.groupBy("week_start", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum(a * F.log(a / b) - _PSEUDOCOUNT * F.log(_PSEUDOCOUNT / b)).alias(
            "by_delivery"
        ),
        F.sum(b * F.log(a / _PSEUDOCOUNT)).alias("by_baseline"),
    )
    baseline_rows, log_sum, weighted_log_sum = (
        lookup_by_column({name: baseline_stats[name][index] for name in columns})
        for index in (1, 2, 3)
    )
    total_pseudocount = _PSEUDOCOUNT * lookup_by_column(num_bins)
    batch_term = (F.col("by_delivery") - _PSEUDOCOUNT * log_sum) / (
        F.col("rows") + total_pseudocount
    )
    baseline_term = (F.col("by_baseline") - weighted_log_sum) / (
        baseline_rows + total_pseudocount
    )
    return adjustments.select(
        "week_start", "column_name", (batch_term - baseline_term).alias("drift")
    )
