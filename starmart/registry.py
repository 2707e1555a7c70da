"""Query registry, built from the public functions in each package's `queries` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

# A query takes a SparkSession and a directory path. Any further parameters have defaults.
Query = Callable[..., DataFrame]
Parameter = int | float | date

QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "incremental",
    "streaming",
    "sketches",
    "models",
)

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def discover_queries() -> dict[str, Query]:
    modules = [
        importlib.import_module(f"starmart.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def supports_warehouse(query: Query) -> bool:
    """Return whether a query also runs on a refreshed warehouse, indicated by taking `folder` instead of `source_dir`."""
    return "folder" in inspect.signature(query).parameters


def parameters(query: Query) -> dict[str, Parameter]:
    """Return a query's configurable numeric and date parameters with their defaults."""
    signature_params = inspect.signature(query).parameters
    return {
        name: param.default
        for name, param in signature_params.items()
        if type(param.default) in _PARSERS
    }


def parse_parameters(query: Query, raw_args: Mapping[str, str]) -> dict[str, Parameter]:
    """Parse a query's string arguments, converting each to the type of its default."""
    defaults = parameters(query)
    unknown = [name for name in raw_args if name not in defaults]
    if unknown:
        raise ValueError(
            f"{query.__name__} has no parameter {unknown[0]}; it has {', '.join(defaults) or 'none'}"
        )
    return {
        name: _PARSERS[type(defaults[name])](value) for name, value in raw_args.items()
    }
