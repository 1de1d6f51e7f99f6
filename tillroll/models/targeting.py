"""Identify the accounts for which an offer is profitable, using a randomised campaign.

The first-stage regression predicts a trial's profit from the account's history. Because treatment
is randomised 50/50, the residual, doubled and signed by treatment arm, has the treatment effect as
its mean. The second-stage regression predicts this pseudo-outcome from the same features (Nie and
Wager, "Quasi-oracle estimation of heterogeneous treatment effects", 2021).
"""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import row_count
from tillroll.models import fitting
from tillroll.models.history import (
    MAX_MULTIPLE,
    activity_features,
    clipped_ratio,
    build_snapshots,
    baseline_weekly_spend,
    aggregate_by_relative_week,
)
from tillroll.operators.joins import lookup
from tillroll.plans.trials import filter_valid_trials
from tillroll.sources.scratch import Scratch, materialise


def _targeting_features() -> dict[str, Column]:
    return {
        **activity_features(),
        "discount_use": F.col("discount_share"),
        "basket_size": F.ln("basket"),
        "active_discount_use": F.col("discount_share") * F.col("active_weeks_12w") / 12,
    }


def build_account_profiles(orders: DataFrame, start: date) -> DataFrame:
    """Compute features and two-week baseline spend (`usual`) per account, before `start`."""
    baseline_spend = 2 * baseline_weekly_spend() + F.col("basket") / 2
    features = _targeting_features()
    accounts_df = build_snapshots(
        aggregate_by_relative_week(orders, start), [0]
    ).withColumns({**features, "usual": baseline_spend})
    return accounts_df.select("customer_id", "usual", *features)


def _fit_linear_regression(
    df: DataFrame, label: Column, prediction_col: str
) -> LinearRegressionModel:
    feature_cols = list(_targeting_features())
    train_df = fitting.add_prior_examples(
        df.select(label.alias("label"), *feature_cols), [0.0]
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-3, predictionCol=prediction_col
    )
    return regression.fit(
        train_df.select("label", fitting.assemble_features(map(F.col, feature_cols)))
    )


def _compute_observed_lifts(trials: DataFrame) -> dict:
    """Compute the observed profit lift per trial for recommended and non-recommended accounts."""
    arm_stats_df = trials.groupBy("recommended", "offered").agg(
        row_count().alias("trials"),
        F.avg("profit").alias("mean"),
        (F.var_pop("profit") / row_count()).alias("variance"),
    )
    stats = {(row.recommended, row.offered): row for row in arm_stats_df.collect()}
    return {
        name: {
            "trials": stats[recommended, 1].trials + stats[recommended, 0].trials,
            "lift": stats[recommended, 1].mean - stats[recommended, 0].mean,
            "error": (stats[recommended, 1].variance + stats[recommended, 0].variance)
            ** 0.5,
        }
        for name, recommended in (("recommended", True), ("others", False))
        if (recommended, 0) in stats and (recommended, 1) in stats
    }


def offer_targeting(
    trials: DataFrame,
    orders: DataFrame,
    start: date,
    cutoff: date,
    output: str,
    max_multiple: float = MAX_MULTIPLE,
) -> DataFrame:
    """Estimate the offer's two-week `profit_uplift` for each account with orders before `start`.

    The offer is `recommended` if the uplift is positive. Training uses the trials before `cutoff`,
    with profit clipped to `max_multiple` times the baseline spend. Writes the model to
    `<output>/model` and the lifts observed in the holdout trials to `<output>/report.json`.
    """
    spark = orders.sparkSession
    features = _targeting_features()
    with Scratch(spark) as scratch:
        profiles_df = scratch.keep(build_account_profiles(orders, start))
        accounts_df = profiles_df.select(
            "*", fitting.assemble_features(map(F.col, features))
        )
        campaign_df = filter_valid_trials(trials).select(
            "customer_id", "dt", "offered", "profit"
        )
        train_trials_df = campaign_df.filter(F.col("dt") < cutoff)
        train_df = scratch.keep(
            lookup(train_trials_df, accounts_df, ["customer_id"], "inner")
        )

        profit_ratio = clipped_ratio(F.col("profit"), F.col("usual"), max_multiple)
        first_stage_df = _fit_linear_regression(
            train_df, profit_ratio, "expected"
        ).transform(train_df)
        pseudo_outcome = (profit_ratio - F.col("expected")) * (4 * F.col("offered") - 2)
        model = _fit_linear_regression(first_stage_df, pseudo_outcome, "effect")
        uplift = F.col("effect") * F.col("usual")
        scored_df = materialise(
            model.transform(accounts_df).select(
                "customer_id",
                uplift.alias("profit_uplift"),
                (uplift > 0).alias("recommended"),
            )
        )

    model.save(f"{output}/model")
    holdout_df = lookup(
        campaign_df.filter(F.col("dt") >= cutoff), scored_df, ["customer_id"], "inner"
    )
    fitting.write_report(spark, output, _compute_observed_lifts(holdout_df))
    return scored_df
