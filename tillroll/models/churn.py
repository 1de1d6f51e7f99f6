"""Churn prediction for recently active customers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models import fitting
from tillroll.models.history import (
    activity_features,
    season_features,
    build_snapshots,
    sum_over_weeks,
    get_training_weeks,
    aggregate_by_relative_week,
)
from tillroll.sources.scratch import Scratch, materialise

ACTIVE_WEEKS = 12
OUTCOME_WEEKS = 8


def churn_scores(orders: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Score churn risk for the customers who ordered in the 12 weeks before the cutoff.

    `churned` is 1 for customers with no order in the 8 weeks starting at the cutoff, and `score` is
    its predicted probability. The model is trained on earlier snapshots whose labels were known at
    the cutoff. It is saved to `<output>/model`, and its holdout metrics to `<output>/report.json`.
    """
    spark = orders.sparkSession
    churned = (
        (sum_over_weeks("orders", 0, OUTCOME_WEEKS - 1) == 0)
        .cast("int")
        .alias("churned")
    )
    training_weeks = get_training_weeks(OUTCOME_WEEKS)
    features = activity_features()
    with Scratch(spark) as scratch:
        active_snapshots = scratch.keep(
            build_snapshots(
                aggregate_by_relative_week(orders, cutoff),
                [0, *training_weeks],
                churned,
            )
            .filter(F.col(f"orders_{ACTIVE_WEEKS}w") > 0)
            .withColumns(features)
            .select("customer_id", "as_of", "churned", *features)
        )
        feature_vector = fitting.assemble_features(
            [*map(F.col, features), *season_features(active_snapshots, training_weeks)]
        )
        training_snapshots = active_snapshots.filter(
            F.col("as_of") < 0
        ).withColumnRenamed("churned", "label")
        examples = fitting.add_prior_examples(training_snapshots, [0, 1]).select(
            "label", feature_vector
        )
        model = fitting.fit_glm(examples, "binomial", "score")
        holdout = active_snapshots.filter(F.col("as_of") == 0).select(
            "customer_id", "churned", feature_vector
        )
        scored = materialise(model.transform(holdout).drop("features"))

    model.save(f"{output}/model")
    fitting.write_report(spark, output, fitting.evaluate_scores(scored, "churned"))
    return scored
