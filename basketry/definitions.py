"""Job discovery and lookup of each job's reference SQL definition.

A job is a public function that takes (spark, data_dir) and returns a DataFrame. Its SQL definition, in DuckDB's
dialect, is `sql/<job name>.sql` in the job's package. The tests compare the results of the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "learning",
    "mining",
    "models",
    "plans",
    "quality",
    "streaming",
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def all_jobs() -> dict[str, Job]:
    """Discover all jobs that run on the order tables, keyed by name."""
    packages = (import_module(f"basketry.{name}") for name in JOB_PACKAGES)
    module_infos = (
        info
        for package in packages
        for info in iter_modules(package.__path__, f"{package.__name__}.")
    )
    modules = (import_module(info.name) for info in module_infos)
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def get_sql_definition(job: Job) -> str | None:
    """Return the job's SQL query prefixed with the shared views, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not sql_path.is_file():
        return None
    shared_views_path = files("basketry.models") / "sql" / "shared_views.sql"
    return f"{shared_views_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
