"""Batch job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from phreatic import plans
from phreatic.plans import inputs


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name != inputs.__name__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
