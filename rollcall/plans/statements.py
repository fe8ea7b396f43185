"""SQL statements (DuckDB dialect) of what several jobs return, for cross-checking.

Each ``sql/<name>.sql`` states one result over the landed tables, registered as views
under their table names. A statement may use another as a subquery by writing its name
in braces, e.g. ``FROM ({decoded_feed})``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


@cache
def statement(name: str) -> str:
    """The SQL text of statement ``name`` with the statements it uses inlined."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    body = body.strip().rstrip(";")

    def inline(match: re.Match) -> str:
        ref = match.group(1)
        return statement(ref) if (SQL_DIR / f"{ref}.sql").exists() else match.group(0)

    return _INCLUDE.sub(inline, body)
