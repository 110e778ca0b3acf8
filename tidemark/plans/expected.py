"""Reference SQL queries for independently verifying job results.

Each job with a fully specified result has a ``<job>.sql`` file in its package. The queries use the DuckDB
dialect, read from views named after the input tables, and favor readability over performance.
"""

from collections.abc import Callable
from importlib.resources import files


def expected_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none because its result is not fully specified."""
    package = job.__module__.rpartition(".")[0]
    if package and (sql_file := files(package) / f"{job.__name__}.sql").is_file():
        return sql_file.read_text(encoding="utf-8")
    return None
