"""Forecast each customer's revenue over the coming weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide, row_count
from tillroll.models import fitting
from tillroll.models.history import (
    MAX_MULTIPLE,
    activity_features,
    clipped_ratio,
    season_features,
    build_snapshots,
    sum_over_weeks,
    get_training_weeks,
    baseline_weekly_spend,
    aggregate_by_relative_week,
)
from tillroll.schema import MONEY_SUM_TYPE
from tillroll.sources.scratch import Scratch, materialise

FORECAST_WEEKS = 8
# Sample weights equal baseline spend, capped at this value so no single account dominates the fit.
_FULL_WEIGHT_SPEND = 10_000.0


def _compute_error_metrics(forecast_df: DataFrame) -> dict:
    actual = F.col("actual_revenue").cast("double")
    metrics_df = forecast_df.agg(
        row_count().alias("rows"),
        F.avg(F.abs(F.col("predicted_revenue") - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("previous_revenue") - actual)).alias(
            "error_of_repeating_the_past"
        ),
        safe_divide(F.sum("predicted_revenue"), F.sum(actual)).alias(
            "predicted_to_actual_total"
        ),
    )
    return metrics_df.first().asDict()


def spend_forecast(
    orders: DataFrame, cutoff: date, output: str, max_multiple: float = MAX_MULTIPLE
) -> DataFrame:
    """Forecast revenue for the 8 weeks from `cutoff`, for each customer with an earlier order.

    A Poisson regression predicts a multiplier on the customer's baseline spend, so one model
    handles accounts of any size. Training uses only outcomes known at the cutoff, clipped to
    `max_multiple` times the baseline spend.
    Writes the model to `<output>/model` and the holdout error metrics to `<output>/report.json`.
    """
    spark = orders.sparkSession
    revenues = {
        "previous_revenue": sum_over_weeks("revenue", -FORECAST_WEEKS, -1),
        "actual_revenue": sum_over_weeks("revenue", 0, FORECAST_WEEKS - 1),
    }
    outcomes = [
        revenue.cast(MONEY_SUM_TYPE).alias(name) for name, revenue in revenues.items()
    ]
    training_weeks = get_training_weeks(FORECAST_WEEKS)
    features = activity_features()
    with Scratch(spark) as scratch:
        snapshots_df = scratch.keep(
            build_snapshots(
                aggregate_by_relative_week(orders, cutoff),
                [0, *training_weeks],
                *outcomes,
            )
            .withColumns(
                {**features, "usual": FORECAST_WEEKS * baseline_weekly_spend()}
            )
            .select("customer_id", "as_of", *revenues, "usual", *features)
        )
        seasonal_terms = season_features(snapshots_df, training_weeks)
        feature_vector = fitting.assemble_features(
            [*map(F.col, features), *seasonal_terms]
        )
        baseline_spend = F.col("usual")
        spend_ratio = clipped_ratio(
            F.col("actual_revenue"), baseline_spend, max_multiple
        )
        history_df = snapshots_df.filter(F.col("as_of") < 0).select(
            F.greatest(spend_ratio, F.lit(0.0)).alias("label"),
            F.least(baseline_spend, F.lit(_FULL_WEIGHT_SPEND)).alias("weight"),
            "as_of",
            *features,
        )
        train_df = fitting.add_prior_examples(history_df, [1.0]).select(
            "label", "weight", feature_vector
        )
        model = fitting.fit_glm(train_df, "poisson", "factor", weightCol="weight")
        scored_df = model.transform(
            snapshots_df.filter(F.col("as_of") == 0).select("*", feature_vector)
        )
        predicted_revenue = (baseline_spend * F.col("factor")).alias(
            "predicted_revenue"
        )
        forecast_df = materialise(
            scored_df.select("customer_id", *revenues, predicted_revenue)
        )

    model.save(f"{output}/model")
    fitting.write_report(spark, output, _compute_error_metrics(forecast_df))
    return forecast_df
