"""Weekly customer summaries, reports and maintenance jobs for retail orders, built on PySpark."""

from tillroll.jobs.csv_summary import summarise_files
from tillroll.operators.aggregate import (
    group_avg,
    group_sum,
    pivot_avg,
    pivot_count,
    pivot_sum,
)
from tillroll.operators.conform import (
    add_missing_columns,
    cast_columns,
    fill_nulls,
    rename_and_fill,
    rename_columns,
)
from tillroll.operators.joins import join_metrics
from tillroll.operators.modes import group_mode
from tillroll.operators.periods import add_period_start
from tillroll.plans.summary import summarise
from tillroll.schema import MONEY
from tillroll.sources.csv_files import read_csv
from tillroll.sources.orders import load_orders
from tillroll.sources.store import Store

__all__ = [
    "MONEY",
    "Store",
    "add_missing_columns",
    "add_period_start",
    "cast_columns",
    "fill_nulls",
    "group_avg",
    "group_mode",
    "group_sum",
    "join_metrics",
    "load_orders",
    "pivot_avg",
    "pivot_count",
    "pivot_sum",
    "read_csv",
    "rename_and_fill",
    "rename_columns",
    "summarise",
    "summarise_files",
]
