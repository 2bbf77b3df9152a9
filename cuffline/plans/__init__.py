"""Predefined queries and jobs over a directory of stored tables.

Each public function takes a SparkSession and the data directory, and returns a DataFrame. Plans
that write output use a new directory under `spark.checkpoint.dir` and read their result from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cuffline.plans import (
    consumer,
    crises,
    dashboard,
    models,
    observations,
    patients,
    readings,
    sinks,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    observations,
    sinks,
    consumer,
    dashboard,
    patients,
    readings,
    crises,
    models,
)


def get_plans() -> dict[str, Plan]:
    """Return all public plan functions, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
