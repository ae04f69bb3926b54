"""Every job by name, and the jobs that have a DuckDB statement."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fareflow.plans import gold, landing, reports, requests, streams

_MODULES = (gold, requests, reports, landing, streams)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)


def jobs_with_statements() -> list[str]:
    """Names of the jobs with a ``<job>.sql`` DuckDB statement."""
    files = resources.files("fareflow.plans").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
