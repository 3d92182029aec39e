"""Job registry. Each job is a function that takes a SparkSession and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = [
    "marts",
    "plans",
    "sources",
    "incremental",
    "quality",
    "analytics",
    "streaming",
    "models",
]


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"deskclock.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all :data:`PACKAGES`, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
