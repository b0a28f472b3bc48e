"""Predefined queries: each takes a SparkSession and a folder of tables, and returns a DataFrame.

Queries that write data take an ``output`` folder, which defaults to a new folder in the shared
scratch space. Where a query can be expressed in plain SQL, a ``.sql`` file of the same name in
``sql/`` provides a DuckDB reference implementation, and the tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
