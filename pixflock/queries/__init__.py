"""Named queries over the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame. They apply the library's operators and jobs to
the tables in :mod:`pixflock.sources.tables`; any output is written to a new folder under
``spark.checkpoint.dir``.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources


def get_queries_by_name() -> dict[str, Callable]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name != "inputs"
    ]
    return {
        name: query
        for module in (import_module(f"{__package__}.{name}") for name in module_names)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for the query ``name``, used to cross-check its result."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
