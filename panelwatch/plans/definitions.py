"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each ``<job>.sql`` file is stored next to the job's code and favours clarity over scalability. Tests
compare each job's output with its reference query. ``shared_terms.sql`` defines the shared CTEs.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
_SHARED_CTES_PATH = Path(__file__).with_name("shared_terms.sql")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        path.stem for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_CTES_PATH
    )


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query as a complete SQL statement over the input tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a complete SQL statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
