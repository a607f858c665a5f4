"""Discovery of named queries and parsing of their parameters."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from importlib import import_module
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame

from waypulse.functions.time import parse_duration, parse_time

QUERY_AREAS = [
    "roads",
    "sampling",
    "store",
    "providers",
    "news",
    "logs",
    "dashboards",
    "traffic",
]

_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: parse_time,
    timedelta: parse_duration,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"waypulse.plans.{area}.queries") for area in QUERY_AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_parameter_parsers(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    """Return a parser for each query parameter and view field that can be given as a string."""
    query_params = list(inspect.signature(query).parameters.values())[2:]
    type_hints = {parameter.name: parameter.annotation for parameter in query_params}
    if "view" in type_hints:
        type_hints |= inspect.get_annotations(type_hints["view"])
    param_types = {
        name: get_args(hint)[0] if isinstance(hint, UnionType) else hint
        for name, hint in type_hints.items()
    }
    return {
        name: _PARSERS[param_type]
        for name, param_type in param_types.items()
        if param_type in _PARSERS
    }


def parse_parameters(
    query: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Parse string parameter values into keyword arguments for a query."""
    parsers = get_parameter_parsers(query)
    query_params = inspect.signature(query).parameters
    if unknown := sorted(set(raw_params) - set(parsers)):
        raise ValueError(
            f"{query.__name__} has no parameter {unknown[0]}; it takes {sorted(parsers)}"
        )
    kwargs = {name: parsers[name](raw_value) for name, raw_value in raw_params.items()}
    if view_overrides := {
        name: kwargs.pop(name) for name in raw_params if name not in query_params
    }:
        kwargs["view"] = replace(query_params["view"].default, **view_overrides)
    return kwargs
