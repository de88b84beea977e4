"""Published streams and per-device run state: effective readings, alarm words, runs, words, watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.text import not_blank
from wardflow.functions.time import DEFAULT_ZONE, commit_of, time_label
from wardflow.operators.alarms import ALARM_RECORD_FIELDS, unpivot_alarms
from wardflow.operators.envelope import EFFECTIVE_FIELDS
from wardflow.operators.history import watermark_per_commit
from wardflow.operators.merge import running_count
from wardflow.operators.runs import stamp_runs
from wardflow.operators.scan import arrival_slot, running_position
from wardflow.operators.silences import arrival_runs, pump_reports, silences
from wardflow.plans.common import ARRIVAL, alarm_records, effective_records, once, parsed_messages, table


def effective_reading_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised readings of infusing pumps (state exactly 0x02), one per message."""
    return effective_records(spark, tables_dir, distinct=True).select(*EFFECTIVE_FIELDS)


# Payload fields an alarm word record carries.
_ALARM_DATA_FIELDS = ["factoryNum", "injectMode", "deptName", "roomNo", "bedNo",
                      "alarm1", "alarm2", "alarm3", "alarm4"]


def run_stamped_messages(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000,
                         slot_ms: int = 60_000, with_data: bool = False) -> DataFrame:
    """Usable pump messages (non-blank, data object, factory number) stamped with their run start.

    Only arrival columns, pump number and time are carried through the scan,
    plus the data map when ``with_data``.
    """
    rec = alarm_records(spark, tables_dir).filter(not_blank("value"))
    fields = _ALARM_DATA_FIELDS if with_data else []
    rec = once(rec, [*ARRIVAL, F.col("data").getItem("factoryNum").alias("factory_num"), "ts",
                     *[F.col("data").getItem(f).alias(f"_d_{f}") for f in fields]])
    if with_data:
        rec = rec.select(*ARRIVAL, "factory_num", "ts", F.create_map(
            *[x for f in fields for x in (F.lit(f), F.col(f"_d_{f}"))]).alias("data"))
    return stamp_runs(rec, key="factory_num", ts="ts", gap_ms=gap_ms, slot_ms=slot_ms)


def alarm_word_stream(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Alarm words of each message, one record per word, stamped with the start of the pump's run."""
    stamped = run_stamped_messages(spark, tables_dir, with_data=True).withColumn(
        "startDateTime", time_label("run_start", "yyyyMMddHHmmss", zone))
    return unpivot_alarms(stamped, keep=["startDateTime"]).select(*ALARM_RECORD_FIELDS)


def pump_run_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable pump message with the time its pump's current run started."""
    return run_stamped_messages(spark, tables_dir).select(
        "partition_id", "msg_offset", "factory_num", "ts", "run_start")


def pump_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pump run: its start, message count and time range."""
    return (run_stamped_messages(spark, tables_dir)
            .groupBy("factory_num", "run_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("ts").alias("min_ts"),
                 F.max("ts").alias("max_ts")))


def words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "word_events", distinct=True).filter(F.col("word").isNotNull())


def word_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per exact word of the messages carrying it (the state of the keyed count table)."""
    return running_count(words(spark, tables_dir), "word", "cnt")


def word_count_updates(spark: SparkSession, tables_dir: str, slot_ms: int = 60_000) -> DataFrame:
    """Each word message with the running count of its word up to and including it, in arrival order."""
    w = words(spark, tables_dir)
    counted = running_position(w, ["word"], ARRIVAL, arrival_slot(slot_ms), "cnt")
    return counted.select("partition_id", "msg_offset", "word", "cnt")


def watermark_by_commit(spark: SparkSession, tables_dir: str, delay_ms: int = 1000,
                        commit_seconds: int = 60) -> DataFrame:
    """Event-time watermark of the pump topic after each commit that holds messages."""
    p = parsed_messages(spark, tables_dir)
    rows = once(p, ["partition_id", "msg_offset", commit_of("broker_ts", commit_seconds).alias("commit_id"),
                    F.when(F.col("is_object"), F.col("ts")).alias("ts")])
    return watermark_per_commit(rows, "ts", delay_ms).select("commit_id", "watermark")


def silent_pump_alerts(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Every silence of an infusing pump so far, as ``silent_pump_stream`` raises them while they last."""
    messages = table(spark, tables_dir, "pump_messages")
    now = messages.agg(F.max("broker_ts")).first()[0]
    return silences(arrival_runs(pump_reports(messages), gap_ms), now, gap_ms)
