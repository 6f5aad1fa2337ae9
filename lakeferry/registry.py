"""The ready-made queries by name. Each takes a session and the folder of a dataset."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = ("jobs", "plans", "audits", "monitoring", "forecasts", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """The public functions that the area's `queries` module defines, in their order there."""
    module = import_module(f"lakeferry.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
