"""Discover jobs by name and load their equivalent SQL queries."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from pointframe import jobs, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir, ...)`` functions in the job and streaming packages, keyed by name."""
    job_packages = [
        f"{jobs.__name__}.{module_info.name}"
        for module_info in pkgutil.iter_modules(jobs.__path__)
        if module_info.ispkg
    ]
    jobs_by_name = {}
    for package in map(importlib.import_module, [*job_packages, streaming.__name__]):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs_by_name[name] = function
    return jobs_by_name


def load_equivalent_sql(job: Job) -> str | None:
    """Load the job's equivalent DuckDB query from the ``.sql`` file next to its module, or return None if absent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text() if sql_path.is_file() else None
