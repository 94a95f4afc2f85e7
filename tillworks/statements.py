"""Reference DuckDB SQL for validating the results of the Spark queries.

A query's SQL is stored in `sql/<query>.sql` next to its module. The macro `{{name first; second}}` expands
to `name.sql` with its arguments substituted for `$1` and `$2`, so shared expressions are defined once.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_INNERMOST_MACRO_PATTERN = re.compile(
    r"\{\{(\w+) ?((?:(?!\{\{|\}\}).)*)\}\}", re.DOTALL
)
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def _fill_in(term: re.Match[str]) -> str:
    template = _COMMENT_PATTERN.sub(
        "", _find_sql_files()[term[1]].read_text(encoding="utf-8")
    ).strip()
    arguments = term[2].split("; ")
    return (
        "("
        + re.sub(
            r"\$([1-9])",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            template,
        )
        + ")"
    )


def statement(query: Callable) -> str | None:
    """Return the query's equivalent SELECT over the landing tables, or None if it has no SQL equivalent."""
    if query.__name__ not in _find_sql_files():
        return None
    sql = _find_sql_files()[query.__name__].read_text(encoding="utf-8")
    while _INNERMOST_MACRO_PATTERN.search(sql):
        sql = _INNERMOST_MACRO_PATTERN.sub(_fill_in, sql)
    return sql
