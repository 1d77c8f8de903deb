"""Registry of predefined queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from varve.plans.companies import queries as companies
from varve.plans.countries import queries as countries
from varve.plans.currencies import queries as currencies
from varve.plans.customers import queries as customers
from varve.plans.layers import queries as layers
from varve.plans.listings import queries as listings
from varve.plans.profiles import queries as profiles
from varve.plans.responses import queries as responses
from varve.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        layers,
        countries,
        currencies,
        listings,
        responses,
        profiles,
        companies,
        customers,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL stored next to the query's module, or None if there is no such file."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
