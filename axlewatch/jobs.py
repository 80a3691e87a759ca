"""Job discovery. A job is a function of ``(spark, data_dir)`` that computes a DataFrame from a recording."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from axlewatch import analytics, models, plans, quality, streaming

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name."""
    jobs = {}
    for package in (plans, streaming, quality, analytics, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def with_time_overrides(job: Job, timestamps: Sequence[datetime]) -> Job:
    """Return ``job`` with ``timestamps`` overriding its default report time, training cutoff or load cutoffs."""
    if not timestamps:
        return job
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation == Sequence[datetime]:
            return partial(job, **{name: timestamps})
        if parameter.annotation is datetime and len(timestamps) == 1:
            return partial(job, **{name: timestamps[0]})
    raise ValueError(f"{job.__name__} does not take {len(timestamps)} time(s)")
