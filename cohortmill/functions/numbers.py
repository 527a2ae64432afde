"""Strict number parsing.

Spark's casts accept padding, ``NaN``, ``Infinity`` and type suffixes. These are invalid in a study
file, so a string parses only if it fully matches a plain decimal pattern and fits the target type.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class NumberType:
    """A Spark numeric type, optionally restricted to the range 0 to ``highest``."""

    sql_type: str
    highest: int | None = None

    def parse_sql(self, expr: str) -> str:
        """Return SQL that parses the SQL expression ``expr`` as a number (null if invalid)."""
        is_floating_point = self.sql_type in ("float", "double")
        pattern = _DECIMAL_PATTERN if is_floating_point else _INTEGER_PATTERN
        cast_sql = f"try_cast({expr} AS {self.sql_type})"
        is_valid_sql = f"{expr} RLIKE r'{pattern}'"
        if self.highest is not None:
            is_valid_sql += f" AND {cast_sql} BETWEEN 0 AND {self.highest}"
        number_sql = f"CASE WHEN {is_valid_sql} THEN {cast_sql} END"
        if is_floating_point:
            # A floating-point cast returns infinity rather than null on overflow.
            for infinity in ("inf", "-inf"):
                number_sql = f"nullif({number_sql}, {self.sql_type}('{infinity}'))"
        return number_sql

    def parse(self, expr: str) -> Column:
        """Parse the SQL expression ``expr`` as a number (null if invalid)."""
        return F.expr(self.parse_sql(expr))


TINYINT = NumberType("tinyint")
INT = NumberType("int")
BIGINT = NumberType("bigint")
UNSIGNED_BYTE = NumberType("smallint", highest=2**8 - 1)
UNSIGNED_INT = NumberType("bigint", highest=2**32 - 1)
FLOAT = NumberType("float")
DOUBLE = NumberType("double")


def is_finite(column: str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark sorts NaN above infinity."""
    return F.expr(f"abs({column}) < double('inf')")
