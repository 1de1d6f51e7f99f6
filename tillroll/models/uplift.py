"""Estimate a discount offer's effect on each customer's two-week spend, profit and discount.

Outcomes are normalised by the customer's baseline spend so that a few large accounts do not
dominate the fit. The first-stage regression predicts them from the customer's history. Because
treatment is randomised 50/50, the residual, doubled and signed by treatment arm, has the treatment
effect as its mean. The second-stage regression predicts this pseudo-outcome from the same features,
with robust standard errors (White, "A heteroskedasticity-consistent covariance matrix estimator",
1980).
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero
from tillroll.models import fitting
from tillroll.models.history import MAX_MULTIPLE, clipped_ratio
from tillroll.models.targeting import build_account_profiles
from tillroll.operators.joins import lookup
from tillroll.plans.trials import filter_valid_trials
from tillroll.sources.scratch import Scratch, materialise

# Maps each trial outcome to the name of its treatment effect column.
EFFECT_COLUMNS = {
    "revenue": "spend_uplift",
    "profit": "profit_uplift",
    "discount": "discount_cost",
}

# Ridge penalty: shrinks each weight towards 0, as if by this many trials with no effect.
_PRIOR_TRIALS = 10


def _weighted_sum(weights: Iterable[float], terms: Iterable[Column]) -> Column:
    return sum(
        (float(weight) * term for weight, term in zip(weights, terms)), F.lit(0.0)
    )


def _compute_gram_matrix(df: DataFrame, terms: Sequence[Column]) -> np.ndarray:
    """Compute the Gram matrix `X.T @ X`, where the columns of X are `terms`."""

    def compute_batch_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(batch.columns)
            products = (values.T @ values).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    terms_df = df.select(
        *(term.cast("double").alias(f"term_{n}") for n, term in enumerate(terms))
    )
    sums_df = (
        terms_df.mapInArrow(compute_batch_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    flat_indices, totals = (column.to_numpy() for column in sums_df.toArrow().columns)
    return np.bincount(flat_indices, totals, len(terms) ** 2).reshape(len(terms), -1)


def _fit_least_squares(
    df: DataFrame, terms: list[Column], outcomes: list[Column]
) -> tuple:
    """Return the ridge weights (one row per outcome) and the inverse regularised Gram matrix."""
    gram = _compute_gram_matrix(df, terms + outcomes)
    num_terms = len(terms)
    gram_inv = np.linalg.inv(
        gram[:num_terms, :num_terms] + _PRIOR_TRIALS * np.eye(num_terms)
    )
    return gram[num_terms:, :num_terms] @ gram_inv, gram_inv


def _fit_effects(
    trials: DataFrame, terms: list[Column], max_multiple: float
) -> tuple[dict, np.ndarray]:
    """Return the weights for each treatment effect and the covariance of the profit weights."""
    outcomes = [
        clipped_ratio(F.col(name), F.col("usual"), max_multiple)
        for name in EFFECT_COLUMNS
    ]
    outcome_weights, _ = _fit_least_squares(trials, terms, outcomes)
    pseudo_outcomes = [
        (outcome - _weighted_sum(weights, terms)) * (4 * F.col("offered") - 2)
        for outcome, weights in zip(outcomes, outcome_weights)
    ]
    effect_weights, gram_inv = _fit_least_squares(trials, terms, pseudo_outcomes)
    effect_weights = dict(zip(EFFECT_COLUMNS, effect_weights.tolist()))
    pseudo_outcomes = dict(zip(EFFECT_COLUMNS, pseudo_outcomes))
    residuals_df = trials.withColumn(
        "miss",
        pseudo_outcomes["profit"] - _weighted_sum(effect_weights["profit"], terms),
    )
    return (
        effect_weights,
        gram_inv
        @ _compute_gram_matrix(residuals_df, [F.col("miss") * term for term in terms])
        @ gram_inv,
    )


def _evaluate_holdout_uplift(trials: DataFrame, estimates_df: DataFrame) -> dict:
    """Compare estimated uplift to treatment minus control for recommended customers with trials."""
    uplift_exprs = (
        F.sum(F.col(name) * (2 * F.col("offered") - 1)).alias(name)
        for name in EFFECT_COLUMNS
    )
    actual_df = trials.groupBy("customer_id").agg(*uplift_exprs)
    recommended_df = estimates_df.filter("recommended").join(actual_df, "customer_id")
    sum_exprs = (
        coalesce_zero(F.sum(name)).alias(name)
        for name in (*EFFECT_COLUMNS, *EFFECT_COLUMNS.values())
    )
    totals = recommended_df.agg(
        F.count("customer_id").alias("customers"), *sum_exprs
    ).first()
    comparison = {
        outcome: {"estimated": totals[name], "actual": totals[outcome]}
        for outcome, name in EFFECT_COLUMNS.items()
    }
    return {"customers": totals.customers, **comparison}


def discount_uplift(
    trials: DataFrame,
    orders: DataFrame,
    start: date,
    cutoff: date,
    output: str,
    max_multiple: float = MAX_MULTIPLE,
) -> DataFrame:
    """Estimate the `EFFECT_COLUMNS` and `profit_standard_error` for every customer in `orders`.

    The offer is `recommended` if the profit uplift is positive. Features come from orders before
    `start`; customers with no such orders get zeros. Training uses the trials before `cutoff`,
    with outcomes clipped to `max_multiple` times the baseline spend. Writes the model weights and
    the estimated versus observed uplift on the holdout trials to `<output>/report.json`.
    """
    spark = orders.sparkSession
    baseline_spend = F.col("usual")
    campaign_df = filter_valid_trials(trials).select(
        "customer_id", "dt", "offered", *EFFECT_COLUMNS
    )
    with Scratch(spark) as scratch:
        profiles_df = scratch.keep(build_account_profiles(orders, start))
        feature_cols = profiles_df.drop("customer_id", "usual").columns
        terms = [F.lit(1.0), *map(F.col, feature_cols)]
        train_df = lookup(
            campaign_df.filter(F.col("dt") < cutoff),
            profiles_df,
            ["customer_id"],
            "inner",
        )
        weights, covariance = _fit_effects(scratch.keep(train_df), terms, max_multiple)

        effects = {
            name: baseline_spend * _weighted_sum(weights[name], terms)
            for name in EFFECT_COLUMNS
        }
        variance = sum(
            _weighted_sum(row, terms) * term for row, term in zip(covariance, terms)
        )
        estimates_df = profiles_df.select(
            "customer_id",
            effects["revenue"].alias("spend_uplift"),
            effects["profit"].alias("profit_uplift"),
            (baseline_spend * F.sqrt(F.abs(variance))).alias("profit_standard_error"),
            F.greatest(effects["discount"], F.lit(0.0)).alias("discount_cost"),
        )
        customers_df = orders.select("customer_id").dropna().distinct()
        all_estimates_df = customers_df.join(
            estimates_df, "customer_id", "left"
        ).fillna(0.0)
        scored_df = materialise(
            all_estimates_df.withColumn("recommended", F.col("profit_uplift") > 0)
        )

    holdout_metrics = _evaluate_holdout_uplift(
        campaign_df.filter(F.col("dt") >= cutoff), scored_df
    )
    report = {
        "terms": ["base", *feature_cols],
        "weights": weights,
        "held_out": holdout_metrics,
    }
    fitting.write_report(spark, output, report)
    return scored_df
