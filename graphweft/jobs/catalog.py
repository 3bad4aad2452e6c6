"""Registry of jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from graphweft.jobs import (
    degrees,
    estimates,
    files,
    followers,
    groups,
    neighbours,
    nodes,
    paths,
    predictions,
    ranking,
    referrals,
    streams,
    upkeep,
    views,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    views,
    degrees,
    followers,
    ranking,
    paths,
    referrals,
    groups,
    neighbours,
    files,
    nodes,
    upkeep,
    streams,
    estimates,
    predictions,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_sql(job: Job) -> str | None:
    """Return the reference SQL for the job with its default options, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
