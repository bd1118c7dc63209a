"""End-to-end jobs.

Each job is ``job(spark, root, **params) -> DataFrame``: it reads the raw
tables stored under ``root`` (``<root>/<table>.parquet``), runs the
operators and returns the result with its documented columns. Jobs whose
product is a table also have a ``write_*`` step that stores it.

Some jobs carry an SQL statement of their result (a ``.sql`` file beside the module,
DuckDB dialect, over views named after the raw tables) stating the same
result in plain SQL; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL statement of job ``name``, stored as ``candela/plans/sql/<name>.sql``."""
    return resources.files("candela.plans").joinpath("sql", f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    folder = resources.files("candela.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
