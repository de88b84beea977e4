"""Alerts for infusing pumps that have fallen silent, raised while the silence lasts.

A pump is silent when the topic has moved on by more than the allowed gap since the pump's last message.
Its status is that of its message with the greatest device time so far. The stream keeps one row per pump
(last arrival, status, whether the present silence was raised) and upserts alerts by pump and begin of the
silence, so a repeated commit changes nothing and the end of a silence completes its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.time import DEFAULT_ZONE, local_day
from wardflow.operators.merge import latest_row
from wardflow.operators.runs import DEFAULT_GAP_MS
from wardflow.operators.scan import materialize
from wardflow.operators.silences import ALERT_COLUMNS, arrival_runs, older_than, pump_reports, silences
from wardflow.sources.topics import arrival_order
from wardflow.streaming.keyed import KeyedTableWriter

ALERT_KEY = ["factory_num", "silent_from"]
_PUMP_COLUMNS = ["factory_num", "last", "status", "raised"]


def alert_writer(base_path: str) -> KeyedTableWriter:
    """Alerts by pump and begin of the silence; the feed has each alert once and its end once."""
    return KeyedTableWriter(f"{base_path}/alerts", ALERT_KEY, ALERT_COLUMNS,
                            lambda rows: latest_row(rows, ALERT_KEY, F.col("commit_id"), [*ALERT_COLUMNS, "dt", "commit_id"]),
                            ["dt"], feed="commit")


def _pump_writer(base_path: str) -> KeyedTableWriter:
    return KeyedTableWriter(f"{base_path}/pumps", ["factory_num"], _PUMP_COLUMNS,
                            lambda rows: latest_row(rows, ["factory_num"], F.col("commit_id"), [*_PUMP_COLUMNS, "commit_id"]))


def silent_pump_stream(messages: DataFrame, base_path: str, checkpoint: str, gap_ms: int = DEFAULT_GAP_MS,
                       zone: str = DEFAULT_ZONE, trigger_seconds: int = 10, available_now: bool = False) -> StreamingQuery:
    """Raise an alert for every infusing pump without a message for more than ``gap_ms``, also while it is silent.

    A message read later than newer ones of its pump updates the status but neither begins nor ends a silence;
    a message that is read twice therefore changes nothing.
    """
    alerts, pumps = alert_writer(base_path), _pump_writer(base_path)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = batch.agg(F.max("broker_ts")).first()[0]
        if now is None:
            return
        reports = pump_reports(batch)
        if pumps.has_state(spark):
            known = pumps.state(spark)
            now = max(now, known.agg(F.max("last.broker_ts")).first()[0])
            last = known.select("factory_num", F.col("last").alias("_last"))
            arrival = F.greatest(arrival_order(), F.coalesce("_last", arrival_order()))
            reports = reports.join(last, "factory_num", "left").withColumn("_arrival", arrival).select(
                "factory_num", "_arrival.*", "status", "raised")
            reports = reports.unionByName(known.select("factory_num", "last.*", "status", "raised"))
        # Stored before the tables that it was computed from change.
        runs = materialize(arrival_runs(reports, gap_ms))
        found = silences(runs, now, gap_ms)
        alerts.commit(found.withColumn("dt", local_day(F.unix_millis("silent_from"), zone)), batch_id + 1)
        raised = F.col("raised") | older_than(F.col("last.broker_ts"), now, gap_ms)
        pumps.commit(runs.filter("back_at is null").select("factory_num", "last", "status", raised.alias("raised")), batch_id + 1)

    w = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def silent_pumps(spark: SparkSession, base_path: str) -> DataFrame:
    """All alerts raised so far; ``back_at`` is null while a pump is silent."""
    alerts = alert_writer(base_path)
    if alerts.has_state(spark):
        return alerts.state(spark)
    return spark.createDataFrame([], "factory_num string, silent_from timestamp, back_at timestamp, ts bigint, "
                                     "dept_name string, room_no string, bed_no string, drug_name string")
