"""Load the reference DuckDB SQL that defines each query's expected result independently of Spark."""

import re
import sys
from collections.abc import Callable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (\S+)$", re.MULTILINE)


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query's SQL file: ``sql/NAME.sql`` next to its module."""
    return (
        Path(sys.modules[query.__module__].__file__).parent
        / "sql"
        / f"{query.__name__}.sql"
    )


def load_sql_definition(query: Callable) -> str:
    """Load a query's SQL. Each ``-- uses: FILE`` directive includes that file as a CTE named after it."""
    return _expand_includes(get_sql_path(query))


def _expand_includes(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    include_paths = [path.parent / name for name in _USES_PATTERN.findall(statement)]
    if not include_paths:
        return statement
    ctes = ",\n".join(
        f"{file.stem} AS (\n{_expand_includes(file)})" for file in include_paths
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
