"""String expressions. Strings are always compared exactly and sorted by code point."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def to_sql_literals(*values: str) -> str:
    """Format the values as a comma-separated list of SQL string literals.

    Braces are also escaped to prevent Spark's ``${...}`` variable substitution.
    """
    escaped = (re.sub(r"([\\'{])", r"\\\1", value) for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def non_empty(*columns: str) -> Column:
    """Return true if every column is non-null and non-empty, and false otherwise."""
    return F.expr(
        " AND ".join(f"({name} IS NOT NULL AND {name} != '')" for name in columns)
    )


def is_blank(column: str) -> Column:
    """Return true for null or empty strings. Whitespace-only strings are not blank."""
    return F.expr(f"{column} IS NULL OR {column} = ''")


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(string.whitespace))


def ascii_upper(text: Column | str) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def render_map(map_col: Column | str, separator: str) -> Column:
    """Format a map as ``key=value`` pairs sorted by key, without escaping."""
    sorted_entries = F.sort_array(F.map_entries(map_col))
    return F.array_join(
        F.transform(sorted_entries, lambda e: F.concat_ws("=", e.key, e.value)),
        separator,
    )
