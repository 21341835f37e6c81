"""Named queries for the study. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write results also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from coldfit.plans import (
    candidates,
    components,
    exploration,
    loading,
    preparation,
    quality,
    regression,
    streams,
    studies,
    validation,
)

_QUERY_MODULES = [
    studies,
    loading,
    quality,
    preparation,
    regression,
    validation,
    components,
    exploration,
    candidates,
    streams,
]


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(*names: str) -> str:
    """Concatenate the named files in ``sql/`` into an independent DuckDB reference implementation of a query."""
    return "\n".join(
        (resources.files(__name__) / "sql" / f"{name}.sql").read_text()
        for name in names
    )
