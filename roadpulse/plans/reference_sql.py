"""Reference SQL for the read-only jobs, as DuckDB statements.

Each ``sql/<job>.sql`` file states what one job returns, in plain SQL over the
input tables registered as views under their own names (``delivery_files``,
``accident_reports``, ``api_requests``).  Shared building blocks -- the
manifest, header names, bronze, silver and the marts, each written the direct
way (the marts group the materialised join) -- live in ``sql/_views.sql``.
Tests run a job and its statement over the same small tables and compare.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("roadpulse.plans") / "sql"


def available() -> list[str]:
    """Names of the jobs that have a reference statement; streams are started by their callers, so theirs are not among them."""
    return sorted(p.name[:-4] for p in _SQL_DIR.iterdir() if p.name.endswith(".sql") and not p.name.startswith(("_", "streaming_")))


def reference_sql(job: str) -> str:
    """The complete DuckDB statement stating what ``job`` returns."""
    views = (_SQL_DIR / "_views.sql").read_text()
    body = (_SQL_DIR / f"{job}.sql").read_text().strip().rstrip(";")
    return f"WITH {views.strip()}\nSELECT * FROM (\n{body}\n)"
