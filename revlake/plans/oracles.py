"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes a job's result directly over the input
tables, registered as views under their names.  ``{name}`` inside a file is
replaced by the text of ``sql/<name>.sql`` (shared sub-queries).  The tests
compare every job that has a file against it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
# Shared sub-queries, not jobs of their own.
FRAGMENTS = {"current_rows", "serving_rows"}


def _expand(text: str) -> str:
    def inline(match: re.Match) -> str:
        body = (SQL_DIR / f"{match[1]}.sql").read_text()
        return _expand("\n".join(line for line in body.splitlines() if not line.startswith("--")))
    return re.sub(r"\{([a-z_]+)\}", inline, text)


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in FRAGMENTS}
