"""Predict the probability that an order is returned."""

import json
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, row_count
from tillroll.models import fitting
from tillroll.operators.joins import lookup
from tillroll.schema import DELIVERED, RETURNED
from tillroll.sources.filesystem import Folder
from tillroll.sources.scratch import Scratch, materialise

CATEGORIES = ("order_shop", "order_source", "payment_source")
# Smooth each customer's return rate with a prior of this many orders at this return rate.
_PRIOR_ORDER_COUNT = 25
_PRIOR_RETURN_RATE = 0.06


def _numeric_features() -> dict[str, Column]:
    smoothed_returns = (
        coalesce_zero("earlier_returns") + _PRIOR_ORDER_COUNT * _PRIOR_RETURN_RATE
    )
    return_rate = smoothed_returns / (
        coalesce_zero("earlier_orders") + _PRIOR_ORDER_COUNT
    )
    log_revenue = F.ln("order_revenue")
    log_size = F.ln("order_size")
    features = {
        "log_revenue": log_revenue,
        "revenue_unknown": log_revenue.isNull(),
        "log_size": log_size,
        "size_unknown": log_size.isNull(),
        "discounted": F.col("discount_active") > 0,
        "return_record": F.ln(return_rate / _PRIOR_RETURN_RATE),
    }
    return {
        name: coalesce_zero(value.cast("double")) for name, value in features.items()
    }


def _add_return_history(orders: DataFrame, cutoff: date) -> DataFrame:
    """Add the customer's cumulative order and return counts before each order's `week`.

    Orders on or after the cutoff are all assigned to week 0 to prevent target leakage.
    """
    week = F.least(F.floor(F.datediff("dt", F.lit(cutoff)) / 7), F.lit(0))
    orders_with_week = orders.withColumn("week", week)
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = (
        orders_with_week.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "week")
        .agg(
            F.sum(row_count()).over(history_window).alias("earlier_orders"),
            F.sum(F.sum("returned")).over(history_window).alias("earlier_returns"),
        )
    )
    return lookup(orders_with_week, history_df, ["customer_id", "week"])


def _build_vocabulary(orders: DataFrame, common_share: float) -> dict[str, list[str]]:
    unpivoted_df = orders.unpivot([], list(CATEGORIES), "category", "value").dropna()
    counts_df = unpivoted_df.groupBy("category", "value").agg(row_count().alias("rows"))
    min_count = common_share * orders.agg(row_count()).scalar()
    frequent = sorted(counts_df.filter(F.col("rows") >= min_count).collect())
    return {
        name: [row.value for row in frequent if row.category == name]
        for name in CATEGORIES
    }


def _assemble_features(
    numeric_cols: list[str], vocabulary: dict[str, list[str]]
) -> Column:
    def one_hot_encode(name: str) -> Column:
        values = F.lit(vocabulary[name]).cast("array<string>")
        return F.transform(
            values, lambda value: value.eqNullSafe(F.col(name)).cast("double")
        )

    return array_to_vector(
        F.concat(F.array(*numeric_cols), *map(one_hot_encode, vocabulary))
    ).alias("features")


def return_risk(
    orders: DataFrame, cutoff: date, output: str, common_share: float = 0.005
) -> DataFrame:
    """Train on delivered and returned orders before `cutoff`, and score those on or after it.

    `score` is the return probability, predicted from the basket, shop, channel, payment method and
    the customer's return history. Writes the `model`, the category vocabulary (`vocabulary.json`)
    and the holdout metrics (`report.json`) to the `output` directory.

    A categorical value is one-hot encoded if it appears in at least `common_share` of the training
    orders, which by default allows at most 200 values per column. Rare, unseen and null values
    share the column's reference level.
    """
    spark = orders.sparkSession
    settled_df = orders.filter(
        F.col("dt").isNotNull() & F.col("order_type").isin(DELIVERED, RETURNED)
    )
    labelled_df = settled_df.withColumn(
        "returned", (F.col("order_type") == RETURNED).cast("int")
    )
    numeric_features = _numeric_features()
    feature_cols = [*numeric_features, *CATEGORIES]
    base_cols = ["order_id", "customer_id", "dt", "returned"]
    with Scratch(spark) as scratch:
        features_df = scratch.keep(
            _add_return_history(labelled_df, cutoff)
            .withColumns(numeric_features)
            .select(*base_cols, *feature_cols)
        )
        history_df = features_df.filter(F.col("dt") < cutoff).select(
            F.col("returned").alias("label"), *feature_cols
        )
        vocabulary = _build_vocabulary(history_df, common_share)
        feature_vector = _assemble_features(list(numeric_features), vocabulary)
        train_df = fitting.add_prior_examples(history_df, [0, 1]).select(
            "label", feature_vector
        )
        model = fitting.fit_glm(train_df, "binomial", "score")
        holdout_df = features_df.filter(F.col("dt") >= cutoff).select(
            *base_cols, feature_vector
        )
        scored_df = materialise(model.transform(holdout_df).drop("features"))

    model.save(f"{output}/model")
    Folder(spark, output).create_text(
        "vocabulary.json", json.dumps(vocabulary, indent=2)
    )
    fitting.write_report(spark, output, fitting.evaluate_scores(scored_df, "returned"))
    return scored_df
