"""Discovery of runnable queries and jobs by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

PACKAGES = ("analytics", "plans", "streaming", "models")
JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_<name>(spark, source, ...)`` function in ``PACKAGES``, keyed by name."""
    jobs = {}
    for package in PACKAGES:
        for module_info in iter_modules(import_module(f"dealmill.{package}").__path__):
            module = import_module(f"dealmill.{package}.{module_info.name}")
            for name, function in vars(module).items():
                if name.startswith(JOB_PREFIX):
                    jobs[name.removeprefix(JOB_PREFIX)] = function
    return jobs
