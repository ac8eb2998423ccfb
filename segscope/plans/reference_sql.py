"""Reference SQL (DuckDB dialect) that states what a job returns, for testing.

Each ``<job>.sql`` file beside the job modules is a plain query over the
project tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
