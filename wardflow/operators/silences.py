"""Silences of devices: stretches without a message, and the status that a device was in when it fell silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.envelope import parse_envelopes
from wardflow.operators.runs import stamp_runs
from wardflow.sources.topics import ARRIVAL_COLUMNS, arrival_order

ALERT_COLUMNS = ["factory_num", "silent_from", "back_at", "ts", "dept_name", "room_no", "bed_no", "drug_name"]


def pump_reports(messages: DataFrame, state: str = "0x02") -> DataFrame:
    """Each usable message with its pump, its arrival and the status that it reports."""
    data = F.col("data")
    pump = data.getItem("factoryNum")
    field = lambda wire, name: data.getItem(wire).alias(name)
    status = F.struct("ts", *ARRIVAL_COLUMNS, F.coalesce(data.getItem("state") == state, F.lit(False)).alias("infusing"),
                      field("deptName", "dept_name"), field("roomNo", "room_no"), field("bedNo", "bed_no"), field("drugName", "drug_name"))
    usable = F.col("is_object") & data.isNotNull() & (pump != "") & F.col("ts").isNotNull()
    return parse_envelopes(messages).filter(usable).select(
        pump.alias("factory_num"), *ARRIVAL_COLUMNS, status.alias("status"), F.lit(False).alias("raised"))


def older_than(at: Column, now, gap_ms: int) -> Column:
    return F.unix_millis(F.lit(now).cast("timestamp")) - F.unix_millis(at) > gap_ms


def arrival_runs(reports: DataFrame, gap_ms: int) -> DataFrame:
    """The stretches between silences: the last arrival of each, the pump's status then, and the next arrival."""
    stamped = stamp_runs(reports.withColumn("_at", F.unix_millis("broker_ts")), ts="_at", gap_ms=gap_ms, name="_run")
    runs = stamped.groupBy("factory_num", "_run").agg(
        F.max(arrival_order()).alias("last"), F.max("status").alias("status"), F.max("raised").alias("raised"))
    in_order = Window.partitionBy("factory_num").orderBy("_run")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.select("factory_num", "last", F.max("status").over(so_far).alias("status"), "raised",
                       F.timestamp_millis(F.lead("_run").over(in_order)).alias("back_at"))


def silences(runs: DataFrame, now, gap_ms: int) -> DataFrame:
    """Alerts of the silences that follow ``runs``, given the greatest arrival time ``now`` of the topic."""
    at = F.col("last.broker_ts")
    begun = F.col("back_at").isNotNull() | (older_than(at, now, gap_ms) & ~F.col("raised"))
    return runs.filter(begun & F.col("status.infusing")).select(
        "factory_num", at.alias("silent_from"), "back_at", *[F.col(f"status.{c}").alias(c) for c in ALERT_COLUMNS[3:]])
