"""Picklable connection factories for DB-API drivers, opened on the executors."""

from __future__ import annotations

import importlib
from collections.abc import Callable
from typing import Any


class DbApiFactory:
    """Calls ``<module>.connect(*args, **kwargs)`` where it is invoked.

    The module is imported on the executor, so the driver needs no database
    client, and the factory pickles as a module name plus arguments.
    """

    def __init__(self, module: str, *args: Any, **kwargs: Any):
        self.module = module
        self.args = args
        self.kwargs = kwargs

    def __call__(self) -> Any:
        return importlib.import_module(self.module).connect(*self.args, **self.kwargs)


def sqlite_factory(path: str, timeout: float = 120.0) -> Callable[[], Any]:
    """Connections to an SQLite file: a database for jobs on one machine only."""
    return DbApiFactory("sqlite3", path, timeout=timeout)
