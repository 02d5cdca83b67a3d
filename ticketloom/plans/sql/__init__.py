"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The jobs never run these statements. They are an executable specification that the tests check job
output against. ``${name}`` includes another SQL file from this directory or from ``parts``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its ``${name}`` includes."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(match[1]), sql)
