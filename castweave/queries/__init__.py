"""Predefined queries over a folder of input tables, each a function of `(spark, folder)`.

They combine the library's operators and jobs with the settings in `defaults`. Any query output
is written to a new folder under `spark.checkpoint.dir`; call the underlying job to choose the
path. Queries that can be expressed in SQL have a `.sql` file of the same name alongside them.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of each subpackage."""
    packages = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.ispkg
    ]
    modules = [importlib.import_module(f"{__name__}.{package}") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
