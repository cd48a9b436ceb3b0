"""Look up the built-in queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries import (
    estimates,
    incremental,
    layers,
    loads,
    matching,
    models,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    layers,
    quality,
    incremental,
    streams,
    reports,
    matching,
    estimates,
    models,
)
_SQL = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_names() -> list[str]:
    """List the reference SQL names: queries, shared intermediate steps and ground truth values."""
    file_names = (entry.name for entry in _SQL.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def sql_for(name: str) -> str:
    """Build the DuckDB statement that computes ``name`` from views of the source tables.

    A statement may reference others by name. These dependencies are prepended as CTEs.
    """
    known_names = set(sql_names())
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL / f"{cte_name}.sql").read_text(encoding="utf-8").strip()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in known_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
