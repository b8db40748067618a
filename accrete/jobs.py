"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from accrete import plans, streaming

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a CLI job that takes a session and an input directory, and return it unwrapped."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
