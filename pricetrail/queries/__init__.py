"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is read-only and contains one `NAME.parquet` per table in `pricetrail.tables`.
Queries that write use a scratch warehouse in the shared directory, seeded from the data directory,
and return the results written there.

Most queries have an accompanying `.sql` file with the equivalent DuckDB query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions in the topic subpackages, keyed by name."""
    topics = (
        import_module(f"{__name__}.{topic.name}")
        for topic in pkgutil.iter_modules(__path__)
        if topic.ispkg
    )
    return {
        name: query
        for topic in topics
        for name, query in inspect.getmembers(topic, inspect.isfunction)
        if query.__module__ == topic.__name__ and not name.startswith("_")
    }
