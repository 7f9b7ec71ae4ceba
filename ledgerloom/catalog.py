"""Registry of built-in jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the `ledgerloom.plans` modules, keyed by name."""
    module_infos = (
        info
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if not info.ispkg
    )
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
