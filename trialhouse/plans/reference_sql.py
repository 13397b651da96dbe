"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file holds the common table expressions and the final
``SELECT`` of one job.  Two files define the inputs they share:
``sql/clean_export.sql`` (``clean``: the export with missing markers as NULL)
and ``sql/typed_export.sql`` (``typed`` rows with keys, dates and enrollment;
``latest`` versions; ``list_items``; condition, intervention and site items).  The statements read
the source tables as views named ``trial_export``, ``export_file_log`` and
``condition_synonym``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = ("clean_export", "typed_export")


def reference_sql(job: str) -> str:
    """The complete statement for ``job``."""
    body = (SQL_DIR / f"{job}.sql").read_text()
    clean, typed = ((SQL_DIR / f"{name}.sql").read_text() for name in _SHARED)
    return f"WITH\n{clean},\n{typed}{body}"


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)
