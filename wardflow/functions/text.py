"""Small text predicates and conversions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (the White_Space property), including U+3000 and U+00A0.
BLANK_PATTERN = r"^\p{IsWhite_Space}*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for an empty or all-white-space string, null for null."""
    return _col(c).rlike(BLANK_PATTERN)


def not_blank(c) -> Column:
    """True for a non-null string holding at least one non-white-space character."""
    return _col(c).isNotNull() & ~is_blank(c)


def digit_at(s, i) -> Column:
    """The ``i``-th character (1-based, from the left) as TINYINT 0..9; null if absent or not a digit."""
    # One short expression: a row of 32 flags has to fit into a generated method that the JVM still compiles.
    char = F.substring(_col(s), i, 1) if isinstance(i, int) else F.substr(_col(s), i, F.lit(1))
    return char.try_cast("tinyint")


def series_name(device_id) -> Column:
    """Time-series name of a device: ``hp_`` plus the id with every ``-`` made ``_``."""
    return F.concat(F.lit("hp_"), F.translate(_col(device_id), "-", "_"))


def is_integer_text(c) -> Column:
    """True when the text converts to a BIGINT."""
    return _col(c).try_cast("bigint").isNotNull()
