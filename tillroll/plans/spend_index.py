"""A weekly spend index that does not move with the mix of customers who happen to order."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_money, row_count
from tillroll.plans.series import weekly_totals
from tillroll.sources.scratch import Scratch


def _array_literal(values: np.ndarray, element_type: str) -> Column:
    """An array as one constant, which is quick to build and leaves generated code reusable."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(
        f"array<{element_type}>"
    )


def _sum_levels_by_week(customers: DataFrame, indexes: np.ndarray) -> np.ndarray:
    """Set each customer's level from the weekly indexes, and total the levels in each week."""
    index_of = _array_literal(indexes, "double")
    index_sum = F.aggregate(
        "weeks", F.lit(0.0), lambda total, week: total + index_of[week]
    )
    levels = customers.select("weeks", (F.col("revenue") / index_sum).alias("level"))
    weeks = levels.select(F.explode("weeks").alias("week"), "level")
    return np.array(
        [total for _, total in sorted(weeks.groupBy("week").sum("level").collect())]
    )


def _fit_indexes(
    kept: DataFrame, weeks: pa.Table, iterations: int, scratch: Scratch
) -> np.ndarray:
    mondays = _array_literal(weeks["week_start"].cast(pa.int32()).to_numpy(), "int")
    week_number = F.array_position(mondays, F.unix_date("week_start")) - 1
    packed = kept.groupBy("customer_id").agg(
        F.collect_list(week_number.cast("int")).alias("weeks"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    customers = scratch.keep(packed.drop("customer_id")).persist()
    revenues = np.array(weeks["revenue"].to_pylist(), dtype=float)
    indexes = np.ones(len(revenues))
    try:
        for _ in range(iterations):
            indexes = revenues / _sum_levels_by_week(customers, indexes)
    finally:
        customers.unpersist()
    return indexes / indexes.mean()


def like_for_like_index(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit revenue as customer level times weekly index, over customer-weeks with positive revenue.

    Iterative proportional fitting sets levels and indexes in turn. The returned indexes have a
    mean of 1. With each customer's weeks in one row, an iteration is a single pass that shuffles
    one number per week and task, and only the weekly figures are ever collected.
    """
    spark = orders.sparkSession
    with Scratch(spark) as scratch:
        kept = scratch.keep(
            weekly_totals(orders).drop("orders").filter(F.col("revenue") > 0)
        )
        weeks = (
            kept.groupBy("week_start")
            .agg(row_count().alias("customers"), sum_money("revenue").alias("revenue"))
            .toArrow()
            .sort_by("week_start")
        )
        indexes = (
            _fit_indexes(kept, weeks, iterations, scratch) if weeks.num_rows else []
        )
    result = weeks.append_column("spend_index", pa.array(indexes, pa.float64()))
    return spark.createDataFrame(result)
