"""Named queries over a directory of Parquet tables.

Each query is a function of ``(spark, tables_dir)`` that returns a DataFrame. Queries that write
files, tables or models use a new directory under ``spark.checkpoint.dir``, which exists until the
application ends. To retain that output, call the underlying job with your own path.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the query is its DuckDB
reference implementation. It shares no code with the Spark plan, and tests check that rows match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Query:
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules as queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
