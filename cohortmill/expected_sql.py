"""Reference DuckDB SQL that computes each query's expected result for tests.

A query's reference SQL is ``sql/NAME.sql`` in its package. It is written for clarity, not for
scale, and shares no logic with the Spark code. A ``-- include PACKAGE/NAME`` line inlines another
file.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def expand_includes(sql: str) -> str:
    """Recursively expand the include directives in a SQL statement."""
    return _INCLUDE_PATTERN.sub(lambda match: _read(*match.groups()), sql)


def expected_sql(query: Callable) -> str:
    """Return the reference SQL for a function from one of the ``queries`` modules."""
    return _read(query.__module__.split(".")[1], query.__name__)


def _read(package: str, name: str) -> str:
    path = files("cohortmill") / package / "sql" / f"{name}.sql"
    return expand_includes(path.read_text("utf-8"))
