"""Alarm words of a pump message and their 32 flags.

A pump reports up to four alarm words (``alarm1``..``alarm4``), each a string
of 32 characters ``0``/``1``.  Flag 1 is the leftmost character.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import digit_at, not_blank
from wardflow.functions.time import DEFAULT_ZONE, local_day, local_hour

FLAG_COUNT = 32
FLAG_COLUMNS = [f"alarm{i}" for i in range(1, FLAG_COUNT + 1)]

ALARM_RECORD_FIELDS = ["factoryNum", "startDateTime", "injectMode", "alarmType", "alarmValue",
                       "alarmTs", "deptName", "roomNo", "bedNo"]


def unpivot_alarms(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per present, non-blank alarm word of each message, with ``alarmType`` 1..4.

    Input rows carry the parsed ``data`` map and ``ts``.  All-zero words are
    kept.  ``keep`` names extra input columns to carry along.
    """
    keep = keep or []
    words = F.array(*[F.struct(F.lit(i).alias("t"), F.col("data").getItem(f"alarm{i}").alias("v"))
                      for i in range(1, 5)])
    exploded = messages.select(*keep, "data", "ts", F.explode(words).alias("_w"))
    return (exploded.filter(not_blank(F.col("_w.v")))
            .select(*keep,
                    F.col("data").getItem("factoryNum").alias("factoryNum"),
                    F.col("data").getItem("injectMode").alias("injectMode"),
                    F.col("_w.t").cast("int").alias("alarmType"),
                    F.col("_w.v").alias("alarmValue"),
                    F.col("ts").alias("alarmTs"),
                    F.col("data").getItem("deptName").alias("deptName"),
                    F.col("data").getItem("roomNo").alias("roomNo"),
                    F.col("data").getItem("bedNo").alias("bedNo")))


def decode_alarm_bits(alarms: DataFrame, zone: str = DEFAULT_ZONE,
                      keep: list[str] | None = None) -> DataFrame:
    """Alarm-flag row: alarm type as text and 32 TINYINT flags, then location, ts, dt and hh."""
    keep = keep or []
    return alarms.select(
        *keep,
        F.col("factoryNum").alias("factory_num"), F.col("injectMode").alias("inject_mode"),
        F.col("alarmType").cast("string").alias("alarm_type"),
        *[digit_at(F.col("alarmValue"), i).alias(f"alarm{i}") for i in range(1, FLAG_COUNT + 1)],
        F.col("deptName").alias("dept_name"), F.col("roomNo").alias("room_no"),
        F.col("bedNo").alias("bed_no"), F.col("alarmTs").alias("ts"),
        local_day("alarmTs", zone).alias("dt"), local_hour("alarmTs", zone).alias("hh"))


def raised_bits() -> Column:
    """The raised flags (value 1) of a flag row as one number: flag 1 is its lowest bit."""
    bits = [F.when(F.col(c) == 1, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, c in enumerate(FLAG_COLUMNS)]
    return reduce(Column.bitwiseOR, bits)


def raised_flags(flag_rows: DataFrame, keep: list[str], bits: str | None = None) -> DataFrame:
    """One row per raised flag (value 1) of each flag row: ``keep`` columns and ``flag`` 1..32.

    ``bits`` names a column with the row's ``raised_bits``, if the rows have that in place of the flags.
    """
    raised = [F.col(c) == 1 if bits is None else F.col(bits).bitwiseAND(F.lit(1 << i)) != 0 for i, c in enumerate(FLAG_COLUMNS)]
    flags = F.array(*[F.when(is_raised, F.lit(i)) for i, is_raised in enumerate(raised, 1)])
    return (flag_rows.select(*keep, F.explode(flags).alias("flag"))
            .filter(F.col("flag").isNotNull()))
