"""Reference SQL definitions (DuckDB dialect) for jobs with exact results.

The queries in ``sql/`` read the input tables by name and are not designed to scale. They serve as
a readable specification, and the tests compare each job's output with its query.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(job_name: str) -> bool:
    """Return whether the job has a reference query. Estimates and trained models do not."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def load_sql_definition(job_name: str) -> str:
    """Load the job's reference query for the default study as one self-contained statement."""
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs from ``shared_terms.sql``, such as ``usable`` and ``kept_days``."""
    shared_ctes = (_SQL_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
