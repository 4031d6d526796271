"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

_TOPICS_WITH_SQL = (
    "profiling",
    "mentions",
    "quantities",
    "quality",
    "orders",
    "itemsets",
    "rules",
    "peers",
    "timelines",
    "upkeep",
    "streams",
)
_TOPICS = (*_TOPICS_WITH_SQL, "models")


class NamedQuery(NamedTuple):
    """A query function taking ``(spark, data_dir)`` and its equivalent DuckDB SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The summary line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def parameters(self) -> dict[str, Any]:
        """The query's optional parameters and their defaults, excluding those that default to ``None``."""
        params = inspect.signature(self.run).parameters.values()
        return {
            param.name: param.default
            for param in params
            if param.default not in (param.empty, None)
        }


def discover_queries() -> dict[str, NamedQuery]:
    """Collect the topic modules' public functions, pairing each with its uppercase SQL constant, if any."""
    queries = {}
    for topic in _TOPICS:
        module = importlib.import_module(f"{__package__}.{topic}")
        sql_by_name = (
            vars(importlib.import_module(f"{module.__name__}_sql"))
            if topic in _TOPICS_WITH_SQL
            else {}
        )
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = NamedQuery(member, sql_by_name.get(name.upper()))
    return queries
