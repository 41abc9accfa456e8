"""Discovery of the library's batch and streaming jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    _is_job(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    jobs[name] = member
    return jobs


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"
