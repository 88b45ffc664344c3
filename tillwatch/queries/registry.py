"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.queries import (
    causes,
    channels,
    corrections,
    customers,
    deliveries,
    estimates,
    layers,
    models,
    periods,
    products,
    quality,
    reconciliation,
    reports,
    streams,
)

_TOPIC_MODULES = (
    deliveries,
    quality,
    layers,
    reports,
    reconciliation,
    causes,
    products,
    channels,
    customers,
    corrections,
    periods,
    streams,
    estimates,
    models,
)


@dataclass(frozen=True)
class Query:
    """A query function with its topic and, if expressible in SQL, its DuckDB reference query."""

    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(
        module.__name__.rpartition(".")[2],
        func,
        vars(module).get(f"{name.upper()}_SQL"),
    )
    for module in _TOPIC_MODULES
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}
