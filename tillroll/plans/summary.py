"""Customer summary: spend, statuses, discounts, addresses, channel and fees per period."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import ColumnOrName, find_field
from tillroll.functions.dates import format_date, week_start
from tillroll.functions.measures import (
    count_positive,
    count_status,
    when_status,
    last_value,
    net_flag,
    coalesce_zero,
    row_count,
)
from tillroll.functions.numerals import parse_order_id
from tillroll.operators.aggregate import avg_measures, sum_measures
from tillroll.operators.conform import add_missing_columns
from tillroll.operators.joins import join_metrics
from tillroll.operators.modes import compute_modes
from tillroll.operators.periods import parse_business_date, fail_on_malformed_dates
from tillroll.schema import (
    INTEGER_COLUMNS,
    MONEY,
    MONEY_COLUMNS,
    MONEY_AVG_TYPE,
    REQUIRED_COLUMNS,
    STATUS_LABELS,
)
from tillroll.sources.scratch import materialise

KEYS = ("customer_id", "period_start")
PAGE_ROWS = 20

# Target rows per shard (`_share`) of a week, and the maximum shard size for a single task.
SHARE_ROWS = 100_000
MAX_SHARE_ROWS = 500_000

# Columns that the summary averages and sums across all statuses.
AVERAGED_COLUMNS = (
    "order_size",
    "order_revenue",
    "discount_amount",
    "order_delivery_fee",
    "order_packaging_fee",
)
SUMMED_COLUMNS = ("order_revenue", "order_profit")

# All columns read by the summary.
INPUT_COLUMNS = (
    *REQUIRED_COLUMNS,
    *AVERAGED_COLUMNS,
    "order_profit",
    "order_id",
    "address_id",
    "discount_active",
)

Period = Callable[[ColumnOrName], Column]


def assign_order_periods(
    orders: DataFrame, period: Period = week_start, date_column: str = "dt"
) -> DataFrame:
    """Add `dt` and `period_start` as dates, dropping orders with a null customer or date.

    The date may be typed or a yyyyMMdd string. Malformed strings raise an error, since ingestion
    should already have quarantined them.
    """
    checked_orders = fail_on_malformed_dates(orders, date_column)
    parsed_orders = checked_orders.withColumn(
        "dt", parse_business_date(orders, date_column)
    )
    valid_orders = parsed_orders.filter(
        F.col("customer_id").isNotNull() & F.col("dt").isNotNull()
    )
    return valid_orders.withColumn("period_start", period("dt"))


def add_missing_numeric_columns(orders: DataFrame) -> DataFrame:
    """Add missing numeric columns with a default of 0 to keep the output schema stable."""
    with_amounts = add_missing_columns(orders, MONEY_COLUMNS, 0, MONEY)
    return add_missing_columns(with_amounts, INTEGER_COLUMNS, 0, "int")


def overall_measures() -> list[Column]:
    """Return money-typed mean and sum aggregates across all order statuses."""
    return [
        *avg_measures(AVERAGED_COLUMNS, MONEY),
        *sum_measures(SUMMED_COLUMNS, MONEY),
    ]


def status_avg_columns(labels: Mapping[str, str] = STATUS_LABELS) -> list[Column]:
    """Return mean revenue and profit aggregates per status; 0 if the status has no values."""
    return [
        coalesce_zero(F.avg(when_status(column, status)))
        .cast(MONEY_AVG_TYPE)
        .alias(f"{column}_{label}_avg")
        for column in SUMMED_COLUMNS
        for status, label in labels.items()
    ]


def status_item_total_columns(
    labels: Mapping[str, str] = STATUS_LABELS,
) -> list[Column]:
    """Return item total aggregates per status; 0 if the status has no values."""
    return [
        coalesce_zero(F.sum(when_status("order_size", status))).alias(
            f"order_size_{label}_sum"
        )
        for status, label in labels.items()
    ]


def status_order_count_columns(
    labels: Mapping[str, str] = STATUS_LABELS,
) -> list[Column]:
    """Return order count aggregates per status."""
    return [
        count_status(status).alias(f"order_count_{label}")
        for status, label in labels.items()
    ]


def discount_flag() -> Column:
    """Flag whether a discount was used: 1 or 0, or null if no order has a value."""
    return net_flag("discount_active").alias("discount_active")


def last_address(orders: DataFrame) -> Column:
    """Return the address of the latest order by date and then order ID, even if it is null.

    String order IDs are compared numerically first, so order 10 sorts after order 9.
    """
    order_id_field = find_field(orders, "order_id")
    if order_id_field is None:
        tiebreakers = []
    elif isinstance(order_id_field.dataType, StringType):
        tiebreakers = [parse_order_id("order_id"), "order_id"]
    else:
        tiebreakers = ["order_id"]
    return last_value("address_id", "dt", *tiebreakers).alias("last_address")


def fee_count(fee: str) -> Column:
    """Count orders that were charged the given fee: "delivery_fee" or "packaging_fee"."""
    return count_positive(f"order_{fee}").alias(f"order_count_w_{fee}")


def _leading_aggregates(
    rows: DataFrame, status_labels: Mapping[str, str]
) -> list[Column]:
    return [
        *overall_measures(),
        *status_avg_columns(status_labels),
        *status_item_total_columns(status_labels),
        discount_flag(),
        last_address(rows),
    ]


def _fee_counts() -> list[Column]:
    return [fee_count("delivery_fee"), fee_count("packaging_fee")]


def _mode_column_aliases(payment_column: str = "order_source") -> dict[str, str]:
    return {"address_id": "top_address", payment_column: "payment_source_top"}


def summarise(
    orders: DataFrame,
    period: Period = week_start,
    *,
    date_column: str = "dt",
    payment_column: str = "order_source",
    status_labels: Mapping[str, str] = STATUS_LABELS,
    extra_measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate typed orders into a 24-column summary per customer and period with orders.

    The output's `dt` is the period's first day as yyyyMMdd. Orders with a null customer or date
    are dropped, and missing numeric columns default to 0. Statuses outside `status_labels`
    contribute to the overall measures only. `extra_measures` are aggregate columns to append,
    such as `status_order_count_columns()`.

    Despite its name, `payment_source_top` has always reported the most frequent sales channel,
    and downstream consumers rely on that. Pass `payment_column="payment_source"` for the payment
    method.

    All measures except the two modes come from one aggregation. The modes come from value counts
    over a narrow projection, so no task has to hold all addresses for a skewed customer key.
    """
    period_orders = assign_order_periods(
        add_missing_numeric_columns(orders), period, date_column
    )
    leading_aggs = _leading_aggregates(period_orders, status_labels)
    measures = period_orders.groupBy(*KEYS).agg(
        *leading_aggs, *_fee_counts(), *extra_measures
    )
    mode_aliases = _mode_column_aliases(payment_column)

    measure_names = measures.columns[len(KEYS) :]
    return join_metrics(
        [measures, compute_modes(period_orders, KEYS, mode_aliases)], KEYS
    ).select(
        "customer_id",
        format_date("period_start").alias("dt"),
        *measure_names[: len(leading_aggs)],
        *mode_aliases.values(),
        *measure_names[len(leading_aggs) :],
    )


def _summarise_by_partition(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Summarise orders with a single shuffle on `_share`.

    Every window and aggregation is keyed by `_share` first, so they all reuse that partitioning.
    """
    group_keys = ["_share", *KEYS]
    count_exprs = {
        f"_{column}_rows": row_count().over(Window.partitionBy(*group_keys, column))
        for column in _mode_column_aliases()
    }
    mode_aggs = [
        last_value(c, f"_{c}_rows").alias(alias)
        for c, alias in _mode_column_aliases().items()
    ]
    with_counts = rows.repartition(num_partitions, "_share").withColumns(count_exprs)
    measures = with_counts.groupBy(*group_keys).agg(
        *_leading_aggregates(rows, STATUS_LABELS), *mode_aggs, *_fee_counts()
    )
    return measures.select(
        "customer_id",
        format_date("period_start").alias("dt"),
        *measures.columns[len(group_keys) :],
    )


def summarise_bucketed(orders: DataFrame, buckets: int = 1) -> DataFrame:
    """Compute the weekly `summarise` output in one shuffle, partitioned to match the store layout.

    Orders are counted eagerly, and each week is split by customer hash into task-sized shards.
    Each shard falls within one of the week's `buckets`, so a store can write the result as
    `gathered`. Oversized shards caused by skewed customer keys fall back to `summarise`.
    """
    period_orders = assign_order_periods(add_missing_numeric_columns(orders))
    weekly_counts = [
        row["count"] for row in period_orders.groupBy("period_start").count().collect()
    ]
    max_weekly_count = max(weekly_counts, default=1)
    shards_per_week = buckets * ceil(max_weekly_count / (buckets * SHARE_ROWS))
    shard_offset = F.unix_date("period_start").cast("bigint") * shards_per_week
    period_orders = period_orders.withColumn(
        "_share",
        shard_offset + F.pmod(F.xxhash64("customer_id"), F.lit(shards_per_week)),
    )
    parallelism = orders.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(sum(weekly_counts) / SHARE_ROWS),
        min(parallelism, len(weekly_counts) * shards_per_week),
        1,
    )

    skewed_shards = []
    if max_weekly_count > MAX_SHARE_ROWS:
        shard_counts = period_orders.groupBy("_share").count()
        skewed_shards = [
            row["_share"]
            for row in shard_counts.filter(f"count > {MAX_SHARE_ROWS}").collect()
        ]
    if not skewed_shards:
        return _summarise_by_partition(period_orders, num_partitions)
    is_skewed = F.col("_share").isin(skewed_shards)
    skewed_summary = summarise(period_orders.filter(is_skewed)).hint("rebalance", "dt")
    return _summarise_by_partition(
        period_orders.filter(~is_skewed), num_partitions
    ).unionByName(skewed_summary)


def get_first_page(summary: DataFrame, rows: int = PAGE_ROWS) -> DataFrame:
    """Return the summary's first rows, ordered deterministically by customer and period."""
    return summary.orderBy("customer_id", "dt").limit(rows)


def print_first_page(summary: DataFrame, rows: int = PAGE_ROWS) -> DataFrame:
    """Print the summary's first page and return it, computing the summary only once."""
    page = get_first_page(materialise(get_first_page(summary, rows)), rows)
    page.show(rows, truncate=False)
    return page
