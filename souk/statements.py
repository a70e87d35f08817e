"""Plain-SQL statements of query results.

Next to the code of a query lies, where its result can be stated in plain
SQL over the store's tables, a ``<query>.sql`` file: the same result written
directly from the query's definition. The tests run it in DuckDB as an
independent check of the Spark job.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("souk.plans", "souk.sources")


def result_sql(name: str) -> str | None:
    """The plain-SQL statement of a query's result, or None if it has none."""
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def result_sql_names() -> list[str]:
    names = set()
    for package in PACKAGES:
        names.update(p.name[:-4] for p in resources.files(package).iterdir()
                     if p.name.endswith(".sql"))
    return sorted(names)
