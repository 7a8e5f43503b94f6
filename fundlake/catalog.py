"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "reports", "quality", "analytics", "streaming", "learning")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module. Each takes a session and a data directory."""
    modules = [import_module(f"fundlake.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
