"""Registered queries: functions of ``(spark, root)`` returning a DataFrame.

``root`` is a folder holding the stored tables as ``<name>.parquet``.  Each
query reads only the tables it needs and leaves execution to Spark.  Where a
query's result can be stated in SQL, the statement sits beside its code, as a
``<query>.sql`` file or a ``<QUERY>_SQL`` constant of its module, written for
DuckDB over the same tables registered as views under their own names; the
tests compare the two.
"""

from __future__ import annotations

import importlib
from importlib import resources

# Plan modules whose ``<QUERY>_SQL`` constants hold reference SQL.
SQL_MODULES = ("favorites", "usage", "pages", "form",)


def statement(name: str) -> str:
    """Text of the ``.sql`` file of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _constants() -> dict[str, str]:
    found = {}
    for module_name in SQL_MODULES:
        module = importlib.import_module(f"{__package__}.{module_name}")
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found


def sql_text(name: str) -> str:
    """Reference SQL of query ``name``: its ``.sql`` file, else its constant."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if path.is_file():
        return path.read_text(encoding="utf-8")
    return _constants()[name]


def sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    files = {p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")}
    return sorted(files | set(_constants()))
