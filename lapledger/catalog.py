"""Job discovery. A job is a public function under ``plans`` or ``streaming`` that takes ``(spark, source_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from lapledger import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name and ordered by module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "source_dir"]:
                    jobs[name] = function
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_job_options(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and their defaults."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
