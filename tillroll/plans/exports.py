"""Pre-load validation of exports: incoming files and rows staged as strings.

Staged rows have a `received_at` and a unique `row_id`, which together define their arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column
from tillroll.functions.dates import parse_date, to_utc_date, week_start
from tillroll.functions.measures import coalesce_zero, row_count
from tillroll.functions.numerals import parse_decimal
from tillroll.operators.joins import lookup
from tillroll.schema import (
    EXPORT_COLUMNS,
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    STATUS_LABELS,
)
from tillroll.sources.csv_files import parse_header_names, extract_header
from tillroll.sources.orders import cast_orders
from tillroll.sources.scratch import leaves_only_result, materialise

ARRIVAL_ORDER_COLUMNS = ("received_at", "row_id")


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Compare each file's header with the schema; it is `loadable` if no required column is missing.

    Run this before loading, since the loader silently fills missing numeric columns with 0.
    """
    header_names = F.col("names")
    optional_columns = sorted(set(ORDER_COLUMNS) - set(REQUIRED_COLUMNS))
    missing_required = F.array_except(F.lit(sorted(REQUIRED_COLUMNS)), header_names)
    headers = files.withColumn("header", extract_header("content"))
    return headers.withColumn("names", parse_header_names("header")).select(
        "file_id",
        F.size(header_names).alias("column_count"),
        missing_required.alias("missing_required"),
        F.array_except(F.lit(optional_columns), header_names).alias("missing_optional"),
        F.sort_array(F.array_except(header_names, F.lit(list(ORDER_COLUMNS)))).alias(
            "extra"
        ),
        (F.size(missing_required) == 0).alias("loadable"),
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return each string column's null count, exact distinct count, maximum length and mode.

    All columns are profiled in one scan. Ties for the mode resolve to the greatest value.
    """
    unpivoted = df.unpivot(
        [], [as_column(name) for name in columns], "column_name", "value"
    )
    # Placeholder rows give each column a profile even if the table is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    value_counts = (
        unpivoted.groupBy("column_name", "value")
        .agg(row_count().alias("rows"))
        .unionByName(placeholders, allowMissingColumns=True)
    )
    has_value = F.col("value").isNotNull()
    most_frequent = F.max(F.when(has_value, F.struct("rows", "value")))
    return value_counts.groupBy("column_name").agg(
        coalesce_zero(F.sum(F.when(~has_value, F.col("rows")))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce_zero(most_frequent["rows"]).alias("top_count"),
    )


def cast_and_validate(staged: DataFrame) -> DataFrame:
    """Cast staged rows, adding an `as_received` struct of raw values and a `faults` error array.

    Each error is `(column_name, fault, cell)`. A non-null value is malformed if it casts to null.
    """
    with_raw = staged.withColumn(
        "as_received", F.struct(*map(as_column, staged.columns))
    )
    get_raw_value = F.col("as_received").getField

    def cast_failed(name: str, result_name: str) -> Column:
        return get_raw_value(name).isNotNull() & F.col(result_name).isNull()

    numeric_columns = [
        name for name in MONEY_COLUMNS + INTEGER_COLUMNS if name in staged.columns
    ]
    checks = [
        *((name, "missing", get_raw_value(name).isNull()) for name in REQUIRED_COLUMNS),
        ("dt", "bad_date", cast_failed("dt", "period_start")),
        (
            "order_type",
            "unknown_status",
            ~get_raw_value("order_type").isin(*STATUS_LABELS),
        ),
        *((name, "bad_number", cast_failed(name, name)) for name in numeric_columns),
    ]

    def build_error(name: str, code: str) -> Column:
        labels = (F.lit(name).alias("column_name"), F.lit(code).alias("fault"))
        return F.struct(*labels, get_raw_value(name).alias("cell"))

    errors = F.array(
        *(F.when(failed, build_error(name, code)) for name, code, failed in checks)
    )
    return cast_orders(with_raw).withColumn("faults", F.array_compact(errors))


def deduplicate_orders(staged: DataFrame) -> DataFrame:
    """Return the last row received per order id, unchanged, with the id's row count as `deliveries`.

    Rows with a null order id are all kept. Uses an aggregate instead of a window so that no single
    task has to hold all duplicates of an order.
    """
    payload_columns = [
        as_column(name)
        for name in staged.columns
        if name not in (*ARRIVAL_ORDER_COLUMNS, "order_id")
    ]
    fallback_key = F.when(F.col("order_id").isNull(), F.col("row_id")).alias(
        "_own_group"
    )
    latest = staged.groupBy("order_id", fallback_key).agg(
        F.max(F.struct(*ARRIVAL_ORDER_COLUMNS, *payload_columns)).alias("_latest"),
        row_count().alias("deliveries"),
    )
    flattened = latest.select("order_id", "_latest.*", "deliveries")
    return flattened.select(*map(as_column, staged.columns), "deliveries")


@leaves_only_result
def reconcile(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each staged order id as 'new', 'same' or 'changed' relative to the stored orders.

    An order is 'same' if its latest staged row matches any stored row on customer, status and
    revenue. Order ids that are not plain integers cannot exist in the stored table and are excluded.
    """
    compare_columns = ["customer_id", "order_type", "order_revenue"]
    numeric_id_orders = staged.filter(
        F.col("order_id").rlike(r"^[0-9]{1,18}\z")
    ).select(
        *ARRIVAL_ORDER_COLUMNS,
        F.col("order_id").try_cast("bigint").alias("order_id"),
        "customer_id",
        "order_type",
        parse_decimal("order_revenue").alias("order_revenue"),
    )
    # Materialise the export so Spark knows its size and can broadcast it without shuffling `stored`.
    latest = materialise(
        deduplicate_orders(numeric_id_orders).select(
            "order_id", "row_id", F.struct(*compare_columns).alias("sent")
        )
    )
    matches = (
        lookup(stored, latest, ["order_id"], "inner")
        .groupBy("order_id")
        .agg(
            row_count().alias("stored_rows"),
            F.bool_or(F.struct(*compare_columns) == F.col("sent")).alias("same"),
        )
    )
    match_status = (
        F.when(F.col("same"), "same").when(~F.col("same"), "changed").otherwise("new")
    )
    return latest.join(matches, "order_id", "left").select(
        "order_id",
        "row_id",
        coalesce_zero("stored_rows").alias("stored_rows"),
        match_status.alias("verdict"),
    )


def summarise_late_arrivals(staged: DataFrame) -> DataFrame:
    """Report the maximum delay, late rows and closed customer-weeks affected per UTC arrival date.

    A row is late if it arrived after the week of its `dt`. Rows without a valid `dt` are excluded.
    """
    arrivals = staged.select(
        to_utc_date("received_at").alias("received_day"),
        parse_date("dt").alias("day"),
        "customer_id",
    ).filter(F.col("day").isNotNull())
    is_late = week_start("day") < week_start("received_day")
    return arrivals.groupBy("received_day").agg(
        row_count().alias("row_count"),
        F.max(F.datediff("received_day", "day")).alias("max_delay"),
        F.count_if(is_late).alias("late_rows"),
        F.count_distinct(
            F.when(is_late, F.col("customer_id")), F.when(is_late, week_start("day"))
        ).alias("reopened_weeks"),
    )
