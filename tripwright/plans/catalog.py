"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripwright.plans import (
    audits,
    dashboards,
    demand,
    fleet,
    history,
    indexing,
    ingest,
    live,
    prediction,
    search,
)

_QUERY_MODULES = (
    ingest,
    indexing,
    search,
    dashboards,
    history,
    demand,
    fleet,
    audits,
    live,
    prediction,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every function in the query modules that takes ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }
