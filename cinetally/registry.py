"""Registry of jobs that can be run by name against a recorded dataset."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

DatasetJob = Callable[..., DataFrame]

_JOB_PACKAGES = ("cinetally.plans", "cinetally.streaming", "cinetally.models")
_jobs: dict[str, DatasetJob] = {}


def dataset_job(func: DatasetJob) -> DatasetJob:
    """Register a function taking `(spark, data_dir, **options)` as a CLI job and return it unchanged."""
    _jobs[func.__name__] = func
    return func


def dataset_jobs() -> dict[str, DatasetJob]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
