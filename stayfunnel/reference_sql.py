"""Reference SQL (DuckDB dialect) stating what a job returns.

Each ``<name>.sql`` file beside a job's module states, in plain SQL over the
raw tables registered as views under their own names, the rows the job named
``<name>`` must return. The test suite runs both and compares them; the
library itself never executes these files.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
