"""Job registry used to build the CLI."""

import importlib
import pkgutil
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tillwork.plans", "tillwork.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI command of the same name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def equivalent_sql() -> dict[str, str]:
    """Map each job name to the DuckDB query that reproduces its result with default options, where one exists."""
    statements = {
        name: getattr(sys.modules.get(f"{function.__module__}_sql"), name.upper(), None)
        for name, function in all_jobs().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
