"""Hold back weekly deliveries with distribution drift before they reach the summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.drift import delivery_drift, ingestion_week
from tillroll.sources.store import Store, Table

DRIFT_REPORT = Table("drift_report")
HELD = Table("held")
RELEASED = Table("released")

# By convention, a population stability index (PSI) above this value indicates significant drift.
DRIFT_THRESHOLD = 0.25


def gate_deliveries(
    store: Store,
    staged: DataFrame,
    baseline: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
) -> None:
    """Route staged rows, unchanged, to `HELD` or `RELEASED`, and write scores to `DRIFT_REPORT`.

    An entire delivery is held if any column drifts from `baseline` by more than `threshold`. All
    three tables are overwritten atomically.
    """
    with store.transaction() as tables, tables.scratch.collecting():
        drift = delivery_drift(staged, baseline)
        exceeds_threshold = (
            F.max("drift").over(Window.partitionBy("week_start")) > threshold
        )
        tables.replace(DRIFT_REPORT, drift.withColumn("held", exceeds_threshold))
        held_weeks = (
            tables.read(DRIFT_REPORT)
            .filter("held")
            .agg(F.collect_set("week_start"))
            .first()[0]
        )
        is_held = F.coalesce(ingestion_week().isin(held_weeks), F.lit(False))
        tables.replace(HELD, staged.filter(is_held))
        tables.replace(RELEASED, staged.filter(~is_held))
