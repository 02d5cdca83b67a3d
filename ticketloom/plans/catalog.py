"""Query registry for the command-line interface."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

# Modules in this package that define queries, in pipeline order.
QUERY_MODULES = (
    "download",
    "ingest",
    "allowlists",
    "tickets",
    "sheets",
    "embed",
    "cluster",
    "workflow",
    "search",
    "analytics",
    "learn",
    "streams",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``QUERY_MODULES`` that take ``spark, data_dir``, by name."""
    return {
        name: function
        for module in (
            importlib.import_module(f"{__package__}.{name}") for name in QUERY_MODULES
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
