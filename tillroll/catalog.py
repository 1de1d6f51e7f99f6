"""Named query registry. Each query takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import queries as job_queries
from tillroll.models import queries as model_queries
from tillroll.operators import queries as operator_queries
from tillroll.plans import queries as plan_queries

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: function
        for module in (operator_queries, plan_queries, job_queries, model_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
