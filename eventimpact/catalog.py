"""Registry of named queries and the independent reference SQL that most are tested against."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "plans",
    "sources",
    "models",
    "reports",
    "quality",
    "sponsors",
    "studies",
    "inference",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's ``queries`` module, in definition order."""
    module = import_module(f"eventimpact.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    return {
        name: query
        for area in QUERY_AREAS
        for name, query in get_area_queries(area).items()
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Load the DuckDB statements in each area's ``sql`` directory.

    Statements may reference each other by name.
    """
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in QUERY_AREAS
        for file in resources.files(f"eventimpact.{area}").joinpath("sql").iterdir()
    }


def build_standalone_sql(name: str) -> str:
    """Build a DuckDB statement that reads only input tables by inlining dependencies as CTEs."""
    definitions = sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
