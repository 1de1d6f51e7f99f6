"""Segment customers by frequency, recency, basket value and discount use."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import coalesce_zero, safe_divide, row_count
from tillroll.models.fitting import assemble_features
from tillroll.plans.series import filter_customer_orders
from tillroll.sources.filesystem import Folder
from tillroll.sources.scratch import leaves_only_result, materialise

_MODEL_FILE = "segments.json"
# A standard deviation within this tolerance is rounding error, so the feature is constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


@leaves_only_result
def customer_traits(orders: DataFrame) -> DataFrame:
    """Compute `orders`, `recency_days`, `revenue_avg` and `discount_share` per customer."""
    customers_df = materialise(
        filter_customer_orders(orders)
        .groupBy("customer_id")
        .agg(
            row_count().alias("orders"),
            F.max("dt").alias("last_dt"),
            coalesce_zero(
                safe_divide(F.sum("order_revenue"), F.count("order_revenue"))
            ).alias("revenue_avg"),
            safe_divide(F.count_if(F.col("discount_active") > 0), row_count()).alias(
                "discount_share"
            ),
        )
    )
    recency = F.datediff(customers_df.agg(F.max("last_dt")).scalar(), "last_dt").alias(
        "recency_days"
    )
    return customers_df.select(
        "customer_id", "orders", recency, "revenue_avg", "discount_share"
    )


def _clustering_features() -> list[Column]:
    return [
        F.ln("orders"),
        F.log1p("recency_days"),
        F.log1p(F.greatest("revenue_avg", F.lit(0.0))),
        F.col("discount_share"),
    ]


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_clustering_features(), means, scales)
    ]


@dataclass(frozen=True)
class Segments:
    """Feature scaling parameters and the cluster centres in standardised feature space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, traits: DataFrame, num_segments: int = 5, seed: int = 1) -> "Segments":
        """Fit k-means and number the segments by descending purchase frequency."""
        features = _clustering_features()
        means, stddevs, distinct_count = traits.agg(
            F.array(*map(F.avg, features)),
            F.array(*map(F.stddev_pop, features)),
            F.approx_count_distinct(F.xxhash64(*features)),
        ).first()
        scales = [
            1 / stddev if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE else 0.0
            for stddev in stddevs
        ]
        if not any(scales):
            origin = [0.0] * len(features)
            return cls(origin, scales, [origin])
        train_df = traits.select(
            assemble_features(_standardise_features(means, scales))
        )
        # Spark's k-means fails if k exceeds the number of distinct points.
        model = KMeans(
            k=min(num_segments, distinct_count), seed=seed, maxIter=100, tol=0.01
        ).fit(train_df)
        centres = sorted(
            (centre.tolist() for centre in model.clusterCenters()), reverse=True
        )
        return cls(means, scales, centres)

    def assign(self, traits: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centre. Also works for unseen customers."""
        scaled_features = _standardise_features(self.means, self.scales)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centre))
                for centre in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return traits.withColumn("segment", nearest_index.cast("int"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaling parameters and cluster centres as human-readable JSON."""
        Folder(spark, model_dir).create_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Segments":
        """Load a model written by `save`."""
        return cls(**json.loads(Folder(spark, model_dir).read_text(_MODEL_FILE)))


def segment_customers(
    orders: DataFrame, output: str, num_segments: int = 5
) -> DataFrame:
    """Fit the model, save it to `output`, and return each customer's features and segment."""
    traits = customer_traits(orders)
    segments = Segments.fit(traits, num_segments)
    segments.save(orders.sparkSession, output)
    return segments.assign(traits)
