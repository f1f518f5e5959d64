"""Named queries over a directory of tables.

Every public function of the modules in ``QUERY_MODULES`` takes ``(spark, table_dir)`` and returns a
DataFrame. For file-based jobs, the table's rows are exported unchanged to files in scratch
space, the job runs on those files, and the result is read from the job's output.

``sql/`` contains a reference implementation in plain DuckDB SQL for each query with an exact result.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "cleaning",
    "graphs",
    "benchmarks",
    "matchmaking",
    "decks",
    "players",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
