"""Discover the library's query functions and their corresponding SQL statements."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from tillhouse import plans, streaming


def discover_sql_queries() -> dict[Callable, str]:
    """Map public functions to the matching uppercase constants in their sibling `sql` modules."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = import_module(module_info.name)
            statements = vars(import_module(f"{module.__package__}.sql"))
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and name.upper() in statements
                ):
                    queries[function] = statements[name.upper()]
    return {
        query: statement
        for query, statement in queries.items()
        if query.__name__[0] != "_"
    }
