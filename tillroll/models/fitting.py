"""Shared model utilities for feature assembly, training, evaluation and reporting."""

import json
import logging
from collections.abc import Iterable
from math import ceil

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import row_count
from tillroll.sources.filesystem import Folder

_LOG = logging.getLogger(__name__)

# Target number of feature values (8 bytes each) that a task reads per training pass.
VALUES_PER_TASK = 4_000_000


def assemble_features(features: Iterable[Column]) -> Column:
    """Assemble numeric columns into the `features` vector column that MLlib expects."""
    return array_to_vector(
        F.array(*(value.cast("double") for value in features))
    ).alias("features")


def add_prior_examples(examples: DataFrame, labels: Iterable[float]) -> DataFrame:
    """Add one synthetic example per label, with `weight` set to 1 and all other columns to 0.

    Their effect on real data is negligible, but they keep the fit defined and neutral on empty input.
    """
    defaults = {
        f.name: F.lit(int(f.name == "weight")).cast(f.dataType) for f in examples.schema
    }
    prior = examples.sparkSession.range(1, numPartitions=1).withColumns(defaults)
    return examples.unionByName(
        prior.withColumn("label", F.explode(F.lit(list(labels)))).select(
            *examples.columns
        )
    )


def _repartition_for_training(examples: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, and more if the data volume requires it.

    Feature vectors are many times larger than their source files, so file size is a poor guide.
    """
    num_features = sum(
        len(example.features) for example in examples.select("features").head(1)
    )
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, ceil(examples.count() * num_features / VALUES_PER_TASK)
    )
    return (
        examples.repartition(num_partitions)
        if examples.rdd.getNumPartitions() < num_partitions
        else examples
    )


def fit_glm(
    examples: DataFrame, family: str, prediction_col: str, **options: str
) -> GeneralizedLinearRegressionModel:
    """Fit a lightly regularised "binomial" or "poisson" regression of `label` on `features`.

    With few features, Newton's method takes about six passes, versus fifty for gradient methods.
    """
    regression = GeneralizedLinearRegression(
        family=family, predictionCol=prediction_col, regParam=1e-3, tol=1e-2, **options
    )
    # Repartition and cache the examples, since every pass reads them again.
    examples = _repartition_for_training(examples).persist()
    try:
        return regression.fit(examples)
    finally:
        examples.unpersist()


def evaluate_scores(scored: DataFrame, label_col: str) -> dict:
    """Evaluate ranking quality (`auc`) and calibration (`mean_score` versus `positive_share`)."""
    metrics = scored.agg(
        row_count().alias("rows"),
        F.avg(label_col).alias("positive_share"),
        F.avg("score").alias("mean_score"),
    ).first()
    has_both_labels = metrics.rows > 0 and 0 < metrics.positive_share < 1
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol=label_col
    )
    return {
        **metrics.asDict(),
        "auc": evaluator.evaluate(scored) if has_both_labels else None,
    }


def write_report(spark: SparkSession, output_dir: str, metrics: dict) -> None:
    """Log a model's metrics and write them to `<output_dir>/report.json`."""
    _LOG.info("%s: %s", output_dir, metrics)
    Folder(spark, output_dir).create_text("report.json", json.dumps(metrics, indent=2))


def read_report(spark: SparkSession, output_dir: str) -> dict:
    """Read a run's metrics from `<output_dir>/report.json`."""
    return json.loads(Folder(spark, output_dir).read_text("report.json"))
