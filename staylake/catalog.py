"""Job discovery and the reference SQL that defines each job's expected output."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

JOB_PACKAGES = ("staylake.plans", "staylake.streaming")


@cache
def jobs(
    packages: tuple[str, ...] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for package in map(import_module, packages):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), _is_job
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the DuckDB SQL files stored alongside the jobs, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def build_reference_sql(name: str) -> str:
    """Build a single DuckDB query that computes the named result from the raw tables.

    A SQL file can reference another by file name; dependencies are prepended as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in sql_files() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
