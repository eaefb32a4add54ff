"""Job discovery and lookup of each job's reference SQL."""

import inspect
import pkgutil
from importlib import import_module, resources

from riskscope.cli import Job

_PACKAGES = ("riskscope.jobs", "riskscope.plans", "riskscope.streaming")

# Shared helper modules in those packages, excluded from job discovery.
_SUPPORT_MODULES = {"study", "evidence", "score_sources", "inputs", "runtime"}


def jobs() -> dict[str, Job]:
    """Return the job packages' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    jobs_by_name = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(package.__path__):
            if module_info.name not in _SUPPORT_MODULES:
                module = import_module(f"{package.__name__}.{module_info.name}")
                members = vars(module).items()
                jobs_by_name |= {
                    name: job for name, job in members if _is_job(job, module.__name__)
                }
    return jobs_by_name


def get_job_sql(job: Job) -> str | None:
    """Return the DuckDB SQL that reproduces the job's result with default settings, if any."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _is_job(candidate: object, module_name: str) -> bool:
    return (
        inspect.isfunction(candidate)
        and candidate.__module__ == module_name
        and not candidate.__name__.startswith("_")
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "data_dir"]
    )
