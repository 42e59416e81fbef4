"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cohortlens.plans import (
    backtests,
    classifiers,
    corrections,
    counseling,
    dashboard,
    explanations,
    exploration,
    first_run,
    history,
    intake,
    listings,
    preparation,
    reports,
    republishing,
    rescoring,
    rollback,
    scorecard,
    scoring,
    training,
    upkeep,
)
from cohortlens.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    history,
    scorecard,
    exploration,
    preparation,
    classifiers,
    explanations,
    training,
    first_run,
    upkeep,
    republishing,
    corrections,
    rollback,
    intake,
    scoring,
    rescoring,
    counseling,
    listings,
    reports,
    backtests,
    dashboard,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
