"""Named queries that train and evaluate a model on the order history in a data directory.

Each run saves its model and report to a new subdirectory of the shared scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import churn, demand, returns, segments, spend, targeting, uplift
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import discount_trials, order_history

# Start dates of the holdout periods.
CUSTOMER_CUTOFF = date(2024, 8, 19)
DEMAND_CUTOFF = date(2024, 9, 16)
CAMPAIGN_CUTOFF = date(2025, 1, 9)

CAMPAIGN_START = date(2024, 10, 17)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the customers into five segments."""
    output = new_scratch_path(spark, "segments")
    return segments.segment_customers(order_history(spark, data_dir), output)


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Score churn risk for recently active customers, alongside the actual outcomes."""
    output = new_scratch_path(spark, "churn")
    return churn.churn_scores(order_history(spark, data_dir), cutoff, output)


def future_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Forecast each customer's next eight weeks of revenue, alongside their actual spend."""
    output = new_scratch_path(spark, "spend")
    return spend.spend_forecast(order_history(spark, data_dir), cutoff, output)


def return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Score return risk for the latest orders, alongside the actual outcomes."""
    output = new_scratch_path(spark, "returns")
    return returns.return_risk(order_history(spark, data_dir), cutoff, output)


def shop_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast each shop's daily orders four weeks ahead, alongside the actual counts."""
    output = new_scratch_path(spark, "demand")
    return demand.demand_forecast(order_history(spark, data_dir), cutoff, output)


def discount_uplift(
    spark: SparkSession, data_dir: str, cutoff: date = CAMPAIGN_CUTOFF
) -> DataFrame:
    """Estimate an offer's uplift and cost for each customer from the randomised campaign."""
    trials = discount_trials(spark, data_dir)
    orders = order_history(spark, data_dir)
    output = new_scratch_path(spark, "uplift")
    return uplift.discount_uplift(trials, orders, CAMPAIGN_START, cutoff, output)


def offer_targeting(
    spark: SparkSession, data_dir: str, cutoff: date = CAMPAIGN_CUTOFF
) -> DataFrame:
    """Use the randomised campaign to identify accounts where the discount offer is profitable."""
    trials = discount_trials(spark, data_dir)
    orders = order_history(spark, data_dir)
    output = new_scratch_path(spark, "targeting")
    return targeting.offer_targeting(trials, orders, CAMPAIGN_START, cutoff, output)
