"""Surrogate keys linking staged rows to their descriptor: a sequence number, then the run ID.

IDs are short because every staged row stores one. The sequence number comes first and fills the
8-byte sort prefix. The run ID prevents an abandoned run's rows from matching a later descriptor.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = 8
_BASE = 36


def descriptor_id(number_col: str, run_id: str) -> Column:
    """Build IDs from a sequence number column. Within a run, IDs sort in sequence order."""
    return F.concat(
        F.lpad(F.conv(number_col, 10, _BASE), _DIGITS, "0"), F.lit(f"-{run_id}")
    )


def descriptor_number(id_col: str) -> Column:
    """Extract the sequence number from a descriptor ID column."""
    return F.conv(F.substring(id_col, 1, _DIGITS), _BASE, 10).cast("bigint")
