"""Job discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in ``plans`` and ``streaming``, keyed by name.

    A job is a public function that takes ``spark`` and ``data_dir``, with all other parameters
    keyword-only. A job that reads no input tables omits ``data_dir`` and takes an ``output_dir``.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    local_functions = {
        name: func for name, func in functions if func.__module__ == module.__name__
    }
    return {name: func for name, func in local_functions.items() if _is_job(func)}


def load_reference_sql(job: Job, name: str | None = None) -> str | None:
    """Load the DuckDB SQL equivalent of ``job`` with default parameters, or None if it has none.

    ``name`` selects another file in the job's directory, such as the exact query for a job that
    returns estimates.
    """
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_job(func: Callable) -> bool:
    argspec = inspect.getfullargspec(func)
    reads_input = argspec.args == ["spark", "data_dir"]
    is_write_only = argspec.args == ["spark"] and "output_dir" in argspec.kwonlyargs
    return (reads_input or is_write_only) and not func.__name__.startswith("_")
