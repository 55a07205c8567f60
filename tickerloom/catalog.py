"""Registry of the jobs available from the command line, keyed by function name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("jobs", "quality", "analytics", "models", "streaming")

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover the public functions in the job packages whose first parameter is ``spark``."""
    jobs = {}
    for package in (import_module(f"tickerloom.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return next(iter(inspect.signature(member).parameters), None) == "spark"
