"""Predefined queries over a folder of study tables. Each takes a Spark session and the folder path.

Queries that run a job publish its output to a new folder under ``spark.checkpoint.dir`` and return the
job's main table. To customise the folder or settings, call the job in ``gazelake.plans`` directly.

If a query can be expressed in plain SQL, the equivalent statement is in ``sql/`` under the query's name.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
        if not module_info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
