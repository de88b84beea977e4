"""Shared preparation of the landed tables for the query plans.

Every plan takes the folder holding the landed tables.  Replays (a second
landing of the same partition and offset) are removed only where rows are
counted; folds keyed on content absorb them because replays are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.time import DEFAULT_ZONE, commit_of, local_day
from wardflow.functions.text import not_blank
from wardflow.operators.alarms import decode_alarm_bits
from wardflow.operators.envelope import (filter_effective, normalize_effective, parse_envelopes,
                                         project_effective_detail)
from wardflow.operators.merge import latest_row
from wardflow.operators.pump import DETAIL_COLUMNS, STATE_COLUMNS, payload_from_frame
from wardflow.sources.topics import ARRIVAL_COLUMNS, arrival_order, distinct_messages, read_table

ARRIVAL = list(ARRIVAL_COLUMNS)
META = ["partition_id", "msg_offset"]
DAILY_KEY = ["dt", "factory_num"]
DETAIL_KEY = ["dt", "hh", "factory_num", "ts"]
DETAIL_OUT = DETAIL_COLUMNS + ["dt", "hh"]
ALARM_KEY = ["dt", "hh", "factory_num", "alarm_type", "ts"]


def table(spark: SparkSession, tables_dir: str, name: str, distinct: bool = False) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    return distinct_messages(df) if distinct else df


def parsed_messages(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """Pump messages with their parsed envelope (see ``parse_envelopes``)."""
    return parse_envelopes(table(spark, tables_dir, "pump_messages", distinct))


def once(rows: DataFrame, cols: list) -> DataFrame:
    """One row per message of a narrow projection of parsed messages.

    Replays are identical landings, so their projections are identical too:
    removing duplicates after projecting moves only the needed columns through
    the shuffle instead of whole raw messages.  ``cols`` must keep
    ``partition_id`` and ``msg_offset``.
    """
    return rows.select(*cols).distinct()


def effective_records(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Effective reading records (21 fields, state exactly 0x02) with arrival columns.

    With ``distinct``, replays are removed from the typed records, which are
    narrower than the raw messages.
    """
    rec = normalize_effective(filter_effective(parsed_messages(spark, tables_dir)), keep=ARRIVAL)
    return rec.distinct() if distinct else rec


def pump_detail(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                columns: list[str] | None = None) -> DataFrame:
    """Keyed detail of effective readings: last arrival per (dt, hh, factory_num, ts).

    With ``columns``, only these are merged; dt and hh follow from ts, so they need not be among them.
    """
    rec = effective_records(spark, tables_dir, distinct=False)
    det = project_effective_detail(rec, zone, keep=ARRIVAL).filter(
        F.col("factory_num").isNotNull() & F.col("ts").isNotNull())
    if columns is None:
        return latest_row(det, DETAIL_KEY, arrival_order(), DETAIL_OUT)
    # Few readings share a pump and a time, so combining them before the shuffle would only sort them twice.
    key = ["factory_num", "ts"]
    return latest_row(det.select(*ARRIVAL, *columns).repartition(*key), key, arrival_order(), columns)


def alarm_records(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """Alarm words of usable messages (non-blank value, data object, non-null factoryNum; ts or 0)."""
    p = parsed_messages(spark, tables_dir, distinct)
    usable = p.filter(F.col("is_object") & F.col("data").isNotNull()
                      & F.col("data").getItem("factoryNum").isNotNull())
    return usable.withColumn("ts", F.coalesce(F.col("ts"), F.lit(0).cast("bigint")))


def alarm_flags(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keyed alarm-flag rows: last arrival per (dt, hh, factory_num, alarm_type, ts).

    dt and hh follow from ts, so the key is (factory_num, ts, alarm_type).  The
    merge runs before the words are split: one aggregate row per (factory_num,
    ts) keeps, for each alarm word, the last-arriving message whose word is not
    blank, and only the winners are decoded into flags.
    """
    rec = alarm_records(spark, tables_dir)
    place = ["injectMode", "deptName", "roomNo", "bedNo"]
    # Only the fields that the merge reads are sorted, not whole messages. Few messages share a pump and a time,
    # so they are brought together as they are; combining them before the shuffle would sort them twice.
    fields = rec.select(*ARRIVAL, "ts", *[F.col("data").getItem(c).alias(c) for c in (
        "factoryNum", *place, *[f"alarm{i}" for i in range(1, 5)])]).repartition("factoryNum", "ts")
    winners = fields.groupBy("factoryNum", "ts").agg(*[
        F.max_by(F.struct(F.col(f"alarm{i}").alias("alarmValue"), *place),
                 F.when(not_blank(f"alarm{i}"), arrival_order())).alias(f"_w{i}")
        for i in range(1, 5)])
    words = winners.select("factoryNum", "ts", F.explode(F.array(*[
        F.struct(F.lit(i).alias("alarmType"), F.col(f"_w{i}").alias("w")) for i in range(1, 5)
    ])).alias("_e")).filter(F.col("_e.w").isNotNull()).select(
        "factoryNum", F.col("_e.w.injectMode").alias("injectMode"),
        F.col("_e.alarmType").alias("alarmType"), F.col("_e.w.alarmValue").alias("alarmValue"),
        F.col("ts").alias("alarmTs"), F.col("_e.w.deptName").alias("deptName"),
        F.col("_e.w.roomNo").alias("roomNo"), F.col("_e.w.bedNo").alias("bedNo"))
    return decode_alarm_bits(words, zone)


def frame_rows(spark: SparkSession, tables_dir: str, distinct: bool = False,
               zone: str = DEFAULT_ZONE, commit_seconds: int = 60) -> DataFrame:
    """Flat pump frames as daily-state rows with arrival columns and their 60-second commit."""
    fr = table(spark, tables_dir, "pump_frames", distinct)
    return fr.select(*ARRIVAL, commit_of("broker_ts", commit_seconds).alias("commit_id"),
                     *payload_from_frame(), F.col("ts"), local_day("ts", zone).alias("dt"))


def state_rows(spark: SparkSession, tables_dir: str, distinct: bool = False,
               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Frames that enter the daily pump state: non-null factory number and time."""
    return frame_rows(spark, tables_dir, distinct, zone).filter(
        F.col("factory_num").isNotNull() & F.col("ts").isNotNull())


def state_order():
    """Order of writes to the daily state: device time, then arrival."""
    return F.struct(F.col("ts").alias("_ts"), arrival_order().alias("_arr"))


def daily_state(rows: DataFrame) -> DataFrame:
    """Each pump's frame with the greatest time per local day (ties to the later arrival)."""
    return latest_row(rows, DAILY_KEY, state_order(), STATE_COLUMNS)
