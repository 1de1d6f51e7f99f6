"""Validate staged raw orders, and split them into typed orders and quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.plans.exports import cast_and_validate
from tillroll.sources.store import Store, Table

ACCEPTED = Table("accepted")
QUARANTINE = Table("quarantine")


def validate_export(store: Store, staged: DataFrame) -> None:
    """Write each staged row to either `ACCEPTED` or `QUARANTINE`, overwriting both tables.

    Rows without a customer id or a parseable date cannot be aggregated and are quarantined
    unchanged. All other rows are cast and accepted. In both tables, `faults` lists the row's
    validation errors.
    """
    has_required_fields = (
        F.col("customer_id").isNotNull() & parse_date("dt").isNotNull()
    )
    with store.transaction() as tables:
        quarantined = cast_and_validate(staged.filter(~has_required_fields))
        tables.replace(QUARANTINE, quarantined.select("as_received.*", "faults"))
        tables.replace(
            ACCEPTED,
            cast_and_validate(staged.filter(has_required_fields)).drop("as_received"),
        )


def build_error_report(store: Store) -> DataFrame:
    """Return one row per invalid value in the export, flagging whether its row was quarantined."""
    tables = store.snapshot()
    accepted, quarantined = (
        tables.read(table).select(
            "row_id",
            F.inline("faults"),
            F.lit(table is QUARANTINE).alias("quarantined"),
        )
        for table in (ACCEPTED, QUARANTINE)
    )
    return accepted.unionByName(quarantined)
