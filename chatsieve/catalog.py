"""Job and report discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("jobs", "streaming", "reports", "graphs", "sketches", "learning")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``PACKAGES`` by name, except readers."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"chatsieve.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: job
                for name, job in vars(module).items()
                if _is_job_function(job, module)
            }
    return jobs


def _is_job_function(member: object, module: ModuleType) -> bool:
    return (
        inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not member.__name__.startswith(("_", "read_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
