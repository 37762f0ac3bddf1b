"""Load the SQL statements stored alongside the queries.

These are independent reference implementations that run in DuckDB against views named after the tables.
`${name}` includes the contents of `name.sql`, and `${name: a; b}` also substitutes its `$1` and `$2` placeholders.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE = re.compile(r"\$\{(\w+):?([^{}]*)\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement called `name` exists."""
    return name in _FILES


def render_statement(name: str, *arguments: str) -> str:
    """Render the statement `name`, substituting positional arguments and expanding includes recursively."""
    sql = _FILES[name].read_text(encoding="utf-8")
    sql = re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1].strip(), sql)
    return _INCLUDE.sub(
        lambda match: render_statement(match[1], *match[2].split(";")), sql
    )
