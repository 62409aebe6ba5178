"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``sql/<job>.sql`` body runs after the shared ``sql/_trip_layers.sql``
prelude, which rebuilds the bronze, typed, silver and star layers as CTEs over
the landing tables registered as views ``raw_trips``, ``landed_files`` and
``previous_bronze``. The tests compare every job that has a body with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "_trip_layers.sql"


def reference_sql(job: str) -> str | None:
    """Complete DuckDB query for ``job``, or None when its result is not fixed (approximate or generated ids)."""
    body = SQL_DIR / f"{job}.sql"
    if not body.exists():
        return None
    prelude = (SQL_DIR / PRELUDE).read_text()
    text = body.read_text().strip()
    joiner = "\n" if text.startswith(",") else "\n"
    return prelude.rstrip() + joiner + text + "\n"


def reference_jobs() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))
