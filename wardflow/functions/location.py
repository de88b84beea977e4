"""Bed location key.

Facts and the patient dimension meet on one integer derived from the three
location strings (department, room, bed).  The value must equal the one the
ward systems already store: each part is trimmed of characters up to U+0020
at both ends, the parts are concatenated, the 32-bit polynomial string hash
with multiplier 31 is taken over UTF-16 code units, and the result is spread
and made non-negative with ``(h ^ (h >>> 16)) & 0x7fffffff``.

The expression is built from native functions, so it runs inside the JVM
without any Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters removed from both ends by the trimming rule: U+0000 to U+0020.
TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"
_MASK32 = 4294967296


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Trim characters up to U+0020 from both ends (U+3000 and other wide spaces stay)."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def string_hash32(s) -> Column:
    """Unsigned 32-bit value of the 31-multiplier hash over the UTF-16 code units of ``s``."""
    units = F.regexp_extract_all(F.hex(F.encode(_col(s), "UTF-16BE")), F.lit("(.{4})"), 1)
    return F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_MASK32)))


def location_id(dept, room, bed) -> Column:
    """Hashed bed location as BIGINT; null when any part is null."""
    s = F.concat(trim_control(dept), trim_control(room), trim_control(bed))
    h = string_hash32(s)
    return F.when(s.isNotNull(), h.bitwiseXOR(F.shiftright(h, 16)).bitwiseAND(0x7FFFFFFF))


# The same rule as a SQL function body, for queries written in SQL.
LOCATION_ID_SQL = r"""
CASE WHEN concat(a, b, c) IS NOT NULL THEN
  (aggregate(regexp_extract_all(hex(encode(concat(
      regexp_replace(a, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', ''),
      regexp_replace(b, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', ''),
      regexp_replace(c, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '')), 'UTF-16BE')), '(.{4})', 1),
    CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296))
   ^ shiftright(aggregate(regexp_extract_all(hex(encode(concat(
      regexp_replace(a, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', ''),
      regexp_replace(b, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', ''),
      regexp_replace(c, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '')), 'UTF-16BE')), '(.{4})', 1),
    CAST(0 AS BIGINT), (acc, u) -> pmod(acc * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296)), 16))
  & 2147483647
END
"""


def register_location_function(spark: SparkSession, name: str = "cal_location") -> str:
    """Register ``name(dept, room, bed)`` as a temporary SQL function and return its name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a STRING, b STRING, c STRING) "
        f"RETURNS BIGINT RETURN {LOCATION_ID_SQL}")
    return name
