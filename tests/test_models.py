"""Test holdout accuracy on sample data, and robustness and data leakage on edge-case data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import functions as F

from tests.support import create_orders_df, rows_of, table
from tillroll.models import churn, demand, returns, segments, spend, targeting, uplift
from tillroll.models.fitting import fit_glm, read_report
from tillroll.models.queries import (
    CAMPAIGN_CUTOFF,
    CAMPAIGN_START,
    CUSTOMER_CUTOFF,
    DEMAND_CUTOFF,
)
from tillroll.sources import tables

EDGE_CASE_CUTOFF = date(2024, 2, 5)


@pytest.fixture
def history(spark, test_data):
    return tables.order_history(spark, str(test_data / "sf0.1"))


@pytest.fixture
def odd_history(spark, odd_dir):
    return tables.order_history(spark, odd_dir)


def area_under_curve(labels, scores):
    ranks = scores.rank()
    num_positives = int(labels.sum())
    num_pairs = num_positives * (len(labels) - num_positives)
    return (
        ranks[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / num_pairs


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, history, tmp_path):
    scored = churn.churn_scores(history, CUSTOMER_CUTOFF, str(tmp_path)).toPandas()
    day_offsets = rows_of(
        history.select("customer_id", F.datediff("dt", F.lit(CUSTOMER_CUTOFF))).dropna()
    )
    active_customers = {
        customer for customer, offset in day_offsets if -84 <= offset < 0
    }
    retained_customers = {
        customer for customer, offset in day_offsets if 0 <= offset < 56
    }
    assert sorted(zip(scored.customer_id, scored.churned)) == sorted(
        (customer, customer not in retained_customers) for customer in active_customers
    )

    auc = area_under_curve(scored.churned, scored.score)
    assert auc > 0.78
    assert scored.score.mean() == pytest.approx(scored.churned.mean(), abs=0.04)
    assert read_report(spark, str(tmp_path))["auc"] == pytest.approx(auc, abs=0.005)
    assert (
        GeneralizedLinearRegressionModel.load(str(tmp_path / "model")).getFamily()
        == "binomial"
    )


def test_spend_forecast_beats_naive_baseline(spark, history, tmp_path):
    forecast = spend.spend_forecast(history, CUSTOMER_CUTOFF, str(tmp_path)).toPandas()
    known_customers = set()
    previous = Counter()
    actual = Counter()
    day_offset = F.datediff("dt", F.lit(CUSTOMER_CUTOFF))
    orders_df = history.dropna(subset=["customer_id", "dt"])
    for customer, offset, revenue in rows_of(
        orders_df.select("customer_id", day_offset, "order_revenue")
    ):
        if offset < 0:
            known_customers.add(customer)
        if -56 <= offset < 56:
            (previous if offset < 0 else actual)[customer] += revenue or 0
    revenue_rows = zip(
        forecast.customer_id, forecast.previous_revenue, forecast.actual_revenue
    )
    assert sorted(revenue_rows) == sorted(
        (customer, previous[customer], actual[customer]) for customer in known_customers
    )

    y_true = forecast.actual_revenue.astype(float)
    mae = (forecast.predicted_revenue - y_true).abs().mean()
    assert mae < (forecast.previous_revenue.astype(float) - y_true).abs().mean()
    assert forecast.predicted_revenue.sum() == pytest.approx(y_true.sum(), rel=0.2)
    assert read_report(spark, str(tmp_path))["mean_absolute_error"] == pytest.approx(
        mae
    )


def test_return_scores_meet_auc_and_calibration_thresholds(history, tmp_path):
    scored = returns.return_risk(history, CUSTOMER_CUTOFF, str(tmp_path)).toPandas()
    completed_df = history.where(F.col("order_type").isin("Delivered", "Returned"))
    assert len(scored) == completed_df.where(F.col("dt") >= CUSTOMER_CUTOFF).count()
    assert area_under_curve(scored.returned, scored.score) > 0.68
    assert scored.score.mean() == pytest.approx(scored.returned.mean(), abs=0.01)


def test_demand_forecast_is_accurate_and_reports_error_per_shop(
    spark, history, tmp_path
):
    forecast = demand.demand_forecast(history, DEMAND_CUTOFF, str(tmp_path)).toPandas()
    counts = Counter(rows_of(history.select("order_shop", "dt").dropna()))
    shops = {shop for shop, day in counts if day < DEMAND_CUTOFF}
    days = [DEMAND_CUTOFF + timedelta(days=n) for n in range(28)]
    assert sorted(
        zip(forecast.order_shop, forecast.dt, forecast.actual_orders)
    ) == sorted((shop, day, counts[shop, day]) for shop in shops for day in days)
    total_error = (forecast.predicted_orders - forecast.actual_orders).abs().sum()
    assert total_error < 0.25 * forecast.actual_orders.sum()
    shop_errors = spark.read.parquet(str(tmp_path / "errors")).toPandas()
    assert (set(shop_errors.order_shop), shop_errors.absolute_error.sum()) == (
        shops,
        pytest.approx(total_error),
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, history, tmp_path
):
    result_df = segments.segment_customers(history, str(tmp_path))
    result_pdf = result_df.toPandas()
    log_revenue = np.log1p(result_pdf.revenue_avg.clip(lower=0))
    features = np.c_[
        np.log(result_pdf.orders),
        np.log1p(result_pdf.recency_days),
        log_revenue,
        result_pdf.discount_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[result_pdf.segment == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() > 0.98
    assert distances.min(axis=1).sum() < 0.5 * (features**2).sum()

    loaded_model = segments.Segments.load(spark, str(tmp_path))
    assert rows_of(loaded_model.assign(result_df.drop("segment"))) == rows_of(result_df)


@pytest.mark.parametrize(("buyers", "expected"), [("ab", [0, 0]), ("abcc", [1, 1, 0])])
def test_identical_customers_share_a_segment(spark, tmp_path, buyers, expected):
    orders_df = create_orders_df(
        spark,
        [{"customer_id": customer, "dt": EDGE_CASE_CUTOFF} for customer in buyers],
    )
    result_df = segments.segment_customers(orders_df, str(tmp_path))
    assert [row[-1] for row in rows_of(result_df)] == expected


@pytest.mark.parametrize(
    ("fit", "prediction"),
    [
        (churn.churn_scores, "score"),
        (spend.spend_forecast, "predicted_revenue"),
        (demand.demand_forecast, "predicted_orders"),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    odd_history, tmp_path, fit, prediction
):
    def predict(orders_df, run_name):
        result_df = fit(orders_df, EDGE_CASE_CUTOFF, str(tmp_path / run_name))
        keys = [
            key
            for key in ("customer_id", "order_shop", "dt")
            if key in result_df.columns
        ]
        return {
            row[:-1]: row[-1] for row in rows_of(result_df.select(*keys, prediction))
        }

    predictions = predict(odd_history, "all")
    assert predictions and all(0 <= value < math.inf for value in predictions.values())
    pre_cutoff_df = odd_history.where(F.col("dt") < EDGE_CASE_CUTOFF)
    assert predict(pre_cutoff_df, "past") == pytest.approx(predictions)


def test_fit_glm_uses_more_partitions_than_cores_for_large_wide_input(
    spark, monkeypatch
):
    def count_rows_per_partition(_, df):
        return [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", count_rows_per_partition)
    features = array_to_vector(F.array_repeat(F.col("id").cast("double"), 400)).alias(
        "features"
    )
    train_df = spark.range(50_000, numPartitions=4).select(
        F.lit(0).alias("label"), features
    )
    partition_sizes = fit_glm(train_df, "binomial", "score")
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) <= 10_010


def test_holdout_labels_do_not_leak_into_return_scores(odd_history, tmp_path):
    opposite_status = F.when(F.col("order_type") == "Returned", "Delivered").when(
        F.col("order_type") == "Delivered", "Returned"
    )
    swapped_status = F.when(F.col("dt") >= EDGE_CASE_CUTOFF, opposite_status).otherwise(
        F.col("order_type")
    )

    def compute_scores(orders_df, run_name):
        scored_df = returns.return_risk(
            orders_df, EDGE_CASE_CUTOFF, str(tmp_path / run_name)
        )
        return [row[-1] for row in rows_of(scored_df.drop("returned"))]

    scores = compute_scores(odd_history, "true")
    assert scores and all(0 <= score <= 1 for score in scores)
    assert compute_scores(
        odd_history.withColumn("order_type", swapped_status), "swap"
    ) == pytest.approx(scores)


@pytest.mark.parametrize("gain", [0, 24])
def test_uplift_recovers_synthetic_effect_and_ignores_holdout_trials(
    spark, tmp_path, gain
):
    # Synthetic customers: an offer costs 2 and adds `gain` revenue for those who order weekly.
    rng, orders, trials = random.Random(1), [], []
    for customer in range(1500):
        is_weekly_buyer = customer % 2
        for week in range(1, 30, 1 if is_weekly_buyer else 3):
            day = CAMPAIGN_START - timedelta(weeks=week)
            orders.append(
                {"customer_id": str(customer), "dt": day, "order_revenue": 20}
            )
        for fortnight in range(8):
            day = CAMPAIGN_START + timedelta(weeks=2 * fortnight)
            offered = rng.randrange(2)
            treatment_effect = gain * is_weekly_buyer if day < CAMPAIGN_CUTOFF else 999
            revenue = rng.randrange(20, 60) + offered * treatment_effect
            profit = revenue / 2 - 2 * offered
            trials.append((str(customer), day, offered, revenue, profit, 2 * offered))

    schema = "customer_id string, dt date, offered int, revenue int, profit double, discount int"
    input_dfs = table(spark, trials, schema), create_orders_df(spark, orders)
    result_df = uplift.discount_uplift(
        *input_dfs, CAMPAIGN_START, CAMPAIGN_CUTOFF, str(tmp_path)
    )
    estimates = result_df.toPandas()
    true_uplift = gain * (estimates.customer_id.astype(int) % 2)
    assert estimates.spend_uplift.tolist() == pytest.approx(
        true_uplift.tolist(), abs=1.5
    )
    assert estimates.discount_cost.tolist() == pytest.approx([2] * 1500, abs=0.1)
    z_scores = (
        estimates.profit_uplift - (true_uplift / 2 - 2)
    ) / estimates.profit_standard_error
    assert (
        z_scores.abs().max() < 3
        and estimates.profit_standard_error.between(0.15, 0.2).all()
    )
    assert (estimates.recommended == (true_uplift > 0)).all()


def test_estimated_uplift_matches_holdout_gains_for_recommended_customers(
    spark, history, test_data, tmp_path
):
    trials_df = tables.discount_trials(spark, str(test_data / "sf0.1"))
    uplift.discount_uplift(
        trials_df, history, CAMPAIGN_START, CAMPAIGN_CUTOFF, str(tmp_path)
    )
    gains = read_report(spark, str(tmp_path))["held_out"]
    num_holdout_customers = (
        trials_df.where(F.col("dt") >= CAMPAIGN_CUTOFF)
        .select("customer_id")
        .distinct()
        .count()
    )
    print(num_holdout_customers, gains)
    assert gains["profit"]["actual"] >= num_holdout_customers
    assert 0.5 < gains["profit"]["estimated"] / gains["profit"]["actual"] < 2
    for metric in ("revenue", "discount"):
        assert gains[metric]["estimated"] == pytest.approx(
            gains[metric]["actual"], rel=0.35
        )


def test_uplift_is_finite_on_edge_case_data(spark, odd_dir, odd_history, tmp_path):
    trials_df = tables.discount_trials(spark, odd_dir)
    result_df = uplift.discount_uplift(
        trials_df, odd_history, EDGE_CASE_CUTOFF, CAMPAIGN_CUTOFF, str(tmp_path)
    )
    customers_df = odd_history.select("customer_id").dropna().distinct()
    assert rows_of(result_df.select("customer_id")) == rows_of(customers_df)
    assert np.isfinite(result_df.drop("customer_id", "recommended").toPandas()).all(
        axis=None
    )


def test_holdout_lift_is_positive_only_for_recommended_accounts(
    spark, history, test_data, tmp_path
):
    trials_df = tables.discount_trials(spark, str(test_data / "sf0.1"))
    targeting.offer_targeting(
        trials_df, history, CAMPAIGN_START, CAMPAIGN_CUTOFF, str(tmp_path)
    )
    report = read_report(spark, str(tmp_path))
    assert report["recommended"]["lift"] > 0 > report["others"]["lift"], report


def test_models_generalise_to_period_not_used_for_model_selection(
    spark, history, tmp_path
):
    cutoff = date(2024, 3, 4)
    orders_df = history.where(F.col("dt") < cutoff + timedelta(weeks=8))
    fit_functions = {
        "churn": churn.churn_scores,
        "spend": spend.spend_forecast,
        "risk": returns.return_risk,
    }
    reports = {}
    for name, fit in fit_functions.items():
        fit(orders_df, cutoff, str(tmp_path / name))
        reports[name] = read_report(spark, str(tmp_path / name))
    print(reports)
    assert reports["churn"]["auc"] > 0.75 and reports["risk"]["auc"] > 0.62
    assert (
        reports["spend"]["mean_absolute_error"]
        < reports["spend"]["error_of_repeating_the_past"]
    )
