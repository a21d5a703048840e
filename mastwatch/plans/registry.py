"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mastwatch.plans import (
    coverage,
    dashboards,
    devices,
    ingest,
    kpis,
    models,
    monitoring,
    network,
    quality,
    star,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        ingest,
        quality,
        star,
        kpis,
        dashboards,
        monitoring,
        network,
        devices,
        coverage,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(plan_name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if its result is not fully deterministic."""
    return getattr(
        inspect.getmodule(PLANS[plan_name]), f"{plan_name.upper()}_SQL", None
    )
