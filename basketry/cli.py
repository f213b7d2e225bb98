"""Command-line interface. Exits with 1 when a file is rejected or a check fails, so a scheduler can gate on it."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from basketry.definitions import all_jobs
from basketry.models.registry import register_sql_views
from basketry.operators.steps import PERMANENT_ERRORS
from basketry.plans import erasure
from basketry.plans.build import build_models
from basketry.plans.daily import publish_catalog, run_daily
from basketry.plans.ingest import ingest_or_fail
from basketry.plans.sample import SAMPLE_USERS, SEED, sample_folder
from basketry.quality.suites import warehouse_offenders
from basketry.session import build_session
from basketry.sources.warehouse import Warehouse

# argparse settings for each option, keyed by the name of the command function's parameter.
OPTIONS = {
    "source": {"required": True, "help": "folder of CSV files"},
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "output": {"required": True, "help": "folder to write to"},
    "full_refresh": {
        "action": "store_true",
        "help": "rebuild the fact from all history",
    },
    "retry_pause": {
        "type": float,
        "default": 180,
        "help": "seconds before a failed step is retried",
    },
    "users": {"type": int, "default": SAMPLE_USERS, "help": "number of users to draw"},
    "seed": {"type": int, "default": SEED, "help": "seed of the draw"},
    "job": {"required": True, "help": "one of the names that the jobs command lists"},
    "data": {"required": True, "help": "warehouse, or folder of Parquet tables"},
    "store_in": {
        "help": "warehouse that keeps the tables and models of a job that stores any"
    },
    "offenders": {"help": "new folder for the values behind failed checks, as Parquet"},
    "query": {"required": True, "help": "SQL over the sixteen table names"},
    "requests": {
        "required": True,
        "help": "Parquet table with the user_id of each user to erase",
    },
}

log = logging.getLogger("basketry")


def ingest(source: str, warehouse: str) -> None:
    """Ingest a folder of CSV files into the raw tables."""
    ingest_or_fail(source, Warehouse(build_session(), warehouse))


def build(warehouse: str, full_refresh: bool) -> None:
    """Build the marts from the raw tables."""
    build_models(Warehouse(build_session(), warehouse), full_refresh)


def check(warehouse: str, offenders: str | None) -> None:
    """Run all data quality checks on a built warehouse."""
    report, violations = warehouse_offenders(Warehouse(build_session(), warehouse))
    if offenders:
        violations.write.parquet(offenders)
    report.raise_if_failed()
    log.info("all checks passed")


def catalog(warehouse: str) -> None:
    """Write the catalog of a built warehouse's tables, columns and row counts."""
    publish_catalog(Warehouse(build_session(), warehouse))


def sql(warehouse: str, query: str, output: str) -> None:
    """Run SQL on a built warehouse, and write the result as Parquet to a new folder."""
    spark = build_session()
    register_sql_views(Warehouse(spark, warehouse))
    spark.sql(query).write.parquet(output)


def erase(warehouse: str, requests: str, output: str) -> None:
    """Delete users from a built warehouse, and write the erasure report as Parquet to a new folder."""
    spark = build_session()
    erasure.erase(
        Warehouse(spark, warehouse), spark.read.parquet(requests)
    ).write.parquet(output)


def reclaimable(warehouse: str) -> None:
    """List paths no longer referenced by any table, which are safe to delete while no job is running."""
    for path in Warehouse(build_session(), warehouse).reclaimable():
        print(path)


def daily(source: str, warehouse: str, full_refresh: bool, retry_pause: float) -> None:
    """Run ingest, build and check, then publish the catalog if all checks pass."""
    spark = build_session()
    result = run_daily(source, Warehouse(spark, warehouse), full_refresh, retry_pause)
    result.summary(spark).show(truncate=False)
    result.checks.raise_if_failed()


def sample(source: str, output: str, users: int, seed: int) -> None:
    """Sample users, with their full order histories, from one CSV folder into another."""
    sample_folder(build_session(), source, output, users, seed)


def jobs() -> None:
    """List the reports, audits, models and streams available to the run command."""
    for name, job in all_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def run(job: str, data: str, output: str, store_in: str | None) -> None:
    """Run one job, and write its result as Parquet to a new folder."""
    job_fn = all_jobs().get(job)
    if job_fn is None:
        raise LookupError(f"there is no job named {job}")
    if store_in and "warehouse_dir" not in inspect.signature(job_fn).parameters:
        raise ValueError(f"{job} takes no warehouse to store in")
    job_kwargs = {"warehouse_dir": store_in} if store_in else {}
    job_fn(build_session(), data, **job_kwargs).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command in (
        ingest,
        build,
        check,
        catalog,
        daily,
        sql,
        erase,
        reclaimable,
        sample,
        jobs,
        run,
    ):
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except PERMANENT_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
