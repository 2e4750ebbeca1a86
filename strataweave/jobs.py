"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from strataweave import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs exported by the `plans` subpackages and `streaming`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        importlib.import_module(module.name) for module in modules if module.ispkg
    ]
    packages.append(streaming)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
