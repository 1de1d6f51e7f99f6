"""Forecast each shop's daily order count for the coming weeks.

A single shop's daily counts are too noisy to estimate seasonality. A baseline with day-of-week
effects, seasonality and trend is fitted on all shops, then scaled by each shop's recent share.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, safe_divide, row_count
from tillroll.models import fitting
from tillroll.sources.scratch import Scratch, materialise

_DAYS_PER_YEAR = 365.25
# Lookback window for the baseline. Seasonality is only fitted with more than a year of history.
_HISTORY_DAYS = 730
_MIN_SEASONALITY_DAYS = 420
# Half-life of the exponential decay weights used to estimate a shop's share.
_HALF_LIFE_DAYS = 21


def _calendar_features(day: Column, include_seasonality: bool) -> list[Column]:
    features = [F.pmod(day, F.lit(7)) == weekday for weekday in range(1, 7)]
    if include_seasonality:
        angle = day * (2 * math.pi / _DAYS_PER_YEAR)
        features += [
            day / _DAYS_PER_YEAR,
            F.sin(angle),
            F.cos(angle),
            F.sin(2 * angle),
            F.cos(2 * angle),
        ]
    return features


def _fit_daily_baseline(history: DataFrame, days_ahead: int) -> DataFrame:
    """Estimate the total `expected` orders of all shops for each historical and forecast `day`."""
    recent_history = history.filter(F.col("day") >= -_HISTORY_DAYS)
    first_day = recent_history.agg(F.coalesce(F.min("day"), F.lit(-1))).first()[0]
    calendar = history.sparkSession.range(first_day, days_ahead, numPartitions=1).toDF(
        "day"
    )
    features = _calendar_features(F.col("day"), -first_day >= _MIN_SEASONALITY_DAYS)
    daily_features = calendar.select("day", fitting.assemble_features(features))

    totals = recent_history.groupBy("day").agg(F.sum("orders").alias("label"))
    examples = (
        daily_features.filter(F.col("day") < 0)
        .join(totals, "day", "left")
        .fillna(0, "label")
    )
    return (
        fitting.fit_glm(examples, "poisson", "expected")
        .transform(daily_features)
        .drop("features")
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute each shop's actual orders, total absolute error and relative error (WAPE)."""
    absolute_error = F.sum(F.abs(F.col("predicted_orders") - F.col("actual_orders")))
    return forecast.groupBy("order_shop").agg(
        F.sum("actual_orders").alias("actual_orders"),
        absolute_error.alias("absolute_error"),
        safe_divide(absolute_error, F.sum("actual_orders")).alias("relative_error"),
    )


def demand_forecast(
    orders: DataFrame, cutoff: date, output: str, days_ahead: int = 28
) -> DataFrame:
    """Forecast daily orders starting at the cutoff for every shop with an earlier order.

    Each row has `actual_orders` and `predicted_orders`; predictions only use data from before the
    cutoff. Per-shop errors are written to the Parquet table `<output>/errors`.
    """
    shop_orders = orders.filter(
        F.col("order_shop").isNotNull()
        & (F.col("dt") < cutoff + timedelta(days=days_ahead))
    )
    with Scratch(orders.sparkSession) as scratch:
        daily_orders = scratch.keep(
            shop_orders.groupBy(
                "order_shop", F.datediff("dt", F.lit(cutoff)).alias("day")
            ).agg(row_count().alias("orders"))
        )
        history = daily_orders.filter(F.col("day") < 0)
        baseline = scratch.keep(_fit_daily_baseline(history, days_ahead))

        # A shop's share covers the days since its first order, including days without orders.
        weight = F.pow(0.5, -F.col("day") / _HALF_LIFE_DAYS)
        first_day = F.greatest(F.min("day"), F.lit(-_HISTORY_DAYS))
        shop_days = history.groupBy("order_shop").agg(
            F.explode(F.sequence(first_day, F.lit(days_ahead - 1))).alias("day")
        )
        grid = shop_days.join(baseline, "day").join(
            daily_orders, ["order_shop", "day"], "left"
        )
        share = safe_divide(
            F.sum(weight * F.col("orders")), F.sum(weight * F.col("expected"))
        )
        shares = (
            grid.filter(F.col("day") < 0)
            .groupBy("order_shop")
            .agg(share.alias("share"))
        )
        forecast = materialise(
            grid.filter(F.col("day") >= 0)
            .join(shares, "order_shop")
            .select(
                "order_shop",
                F.date_add(F.lit(cutoff), F.col("day").cast("int")).alias("dt"),
                coalesce_zero("orders").alias("actual_orders"),
                coalesce_zero(F.col("share") * F.col("expected")).alias(
                    "predicted_orders"
                ),
            )
        )

    compute_forecast_errors(forecast).write.parquet(f"{output}/errors")
    return forecast
