"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes the same table as the job of that name,
over views named after the input tables. ``@name`` inside a file stands for the
query of ``sql/name.sql`` as a subquery, so shared steps are written once.
The tests run both and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@([a-z_][a-z0-9_]*)")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(m):
        inner = m.group(1)
        if (SQL_DIR / f"{inner}.sql").exists():
            body = "\n".join(line for line in reference_sql(inner).splitlines() if not line.startswith("--"))
            return f"({body})"
        return m.group(0)

    return _INCLUDE.sub(expand, text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
