"""Questions that join pumps, monitors and orders at the bed: who was treated, with what, and how they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.time import DEFAULT_ZONE, local_day
from wardflow.operators.enrich import (latest_before, located_facts, patient_dimension, with_fact_location,
                                       with_order_location)
from wardflow.operators.merge import latest_row
from wardflow.operators.monitor import is_numeric_text
from wardflow.operators.runs import stamp_runs
from wardflow.operators.scan import materialize, previous_row, time_slot
from wardflow.plans.common import once, parsed_messages, pump_detail
from wardflow.plans.detail import dwd_vitals_assembly, orders
from wardflow.plans.reports import episodes_of_flags
from wardflow.sources.topics import arrival_order


def _patient_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_order_location(orders(spark, tables_dir)).select("location_id", "ts", "advice_num", "inpati_id")


def with_patient_at(facts: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """``facts`` with the patient of their bed at their own ``ts`` as ``inpati_id``; null if there was none."""
    found = latest_before(facts, _patient_events(spark, tables_dir), "location_id", ["advice_num", "inpati_id"], ["inpati_id"])
    return found.select(*facts.columns, F.col("_found.inpati_id").alias("inpati_id"))


def drug_vitals_profile(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                        limit_ms: int = 120_000) -> DataFrame:
    """Per drug, its readings and the mean vital signs of the patients who were getting it.

    A reading takes the last vitals of the monitor in its bed, if they are at most ``limit_ms`` old.
    """
    readings = with_fact_location(pump_detail(spark, tables_dir, zone)).select("location_id", "ts", "drug_name")
    signs = ["hr", "rr", "spo2"]
    vitals = located_facts(dwd_vitals_assembly(spark, tables_dir, zone)).select("location_id", "ts", "equ_id", *signs)
    found = latest_before(readings, vitals, "location_id", ["equ_id"], ["ts", *signs])
    near = F.when(F.col("ts") - F.col("_found.ts") <= limit_ms, F.col("_found"))
    rows = found.select("drug_name", near.alias("_v")).select("drug_name", "_v", *[F.col(f"_v.{c}").alias(c) for c in signs])
    return rows.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("readings"), F.count("_v").alias("with_vitals"),
        *[F.avg(F.when(is_numeric_text(c), F.regexp_extract(c, "[0-9]+", 0).cast("double"))).alias(f"avg_{c}") for c in signs])


def drug_volume_infused(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, slot_ms: int = 60_000) -> DataFrame:
    """Volume of each drug infused per local day, from the rise of every pump's running volume.

    A running volume that falls has started again at zero.
    """
    readings = pump_detail(spark, tables_dir, zone).select(
        "factory_num", "ts", "dt", "drug_name", F.col("already_inject_value").cast("double").alias("ml")).filter("ml is not null")
    rows = previous_row(readings, ["factory_num"], ["ts"], time_slot(F.col("ts"), slot_ms), ["ml"], "_prev")
    before = F.col("_prev.ml")
    added = F.when(before.isNull(), 0.0).when(F.col("ml") < before, F.col("ml")).otherwise(F.col("ml") - before)
    return rows.groupBy("dt", "drug_name").agg(F.sum(added).alias("volume"), F.count_distinct("factory_num").alias("pumps"))


def misattributed_readings(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Readings credited to a bed's present patient although another one, or none, lay there at the time."""
    readings = located_facts(pump_detail(spark, tables_dir, zone)).select("location_id", "ts", "dt")
    present = patient_dimension(orders(spark, tables_dir)).select("location_id", F.col("inpati_id").alias("given_inpati_id"))
    rows = with_patient_at(readings.join(present, "location_id"), spark, tables_dir).withColumnRenamed("inpati_id", "true_inpati_id")
    wrong = rows.filter(~F.col("given_inpati_id").eqNullSafe(F.col("true_inpati_id")))
    return wrong.groupBy("dt", "given_inpati_id", "true_inpati_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def pump_runs_by_bed(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, gap_ms: int = 60_000) -> DataFrame:
    """Runs of infusing pumps per bed and local day, with the patient of the bed when the run began."""
    readings = with_fact_location(pump_detail(spark, tables_dir, zone)).select(
        "factory_num", "ts", "location_id", "dt", F.timestamp_millis("ts").alias("_at"))
    key = ["factory_num", "run_start", "location_id", "dt"]
    runs = stamp_runs(readings, gap_ms=gap_ms, order=("_at",)).groupBy(*key).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("readings"))
    rows = with_patient_at(runs.withColumn("ts", F.col("run_start")), spark, tables_dir)
    return rows.select("location_id", "dt", "factory_num", "run_start", "first_ts", "last_ts", "readings", "inpati_id")


def alarm_episodes_with_patient(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Alarm episodes with the bed they began in and the patient who lay there then."""
    episodes = episodes_of_flags(spark, tables_dir, zone, with_location=True)
    rows = with_patient_at(episodes.withColumn("ts", F.col("start_ts")), spark, tables_dir)
    return rows.select(*episodes.columns, "inpati_id")


def pump_message_audit(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """What became of the messages of each arrival day, from the topic to the patient-enriched table."""
    data = F.col("data")
    usable = F.col("is_object") & data.isNotNull() & data.getItem("factoryNum").isNotNull() & F.col("ts").isNotNull()
    fate = F.when(~F.coalesce(usable, F.lit(False)), "unusable").when(
        ~F.coalesce(data.getItem("state") == "0x02", F.lit(False)), "other_state")
    messages = once(parsed_messages(spark, tables_dir), [
        "partition_id", "msg_offset", "broker_ts", fate.alias("fate"), "ts", data.getItem("factoryNum").alias("factory_num"),
        data.getItem("deptName").alias("dept_name"), data.getItem("roomNo").alias("room_no"), data.getItem("bedNo").alias("bed_no")])
    day = local_day(F.unix_millis("broker_ts"), zone).alias("arrival_day")
    messages = materialize(with_fact_location(messages).select(
        "partition_id", "msg_offset", "broker_ts", day, "fate", "factory_num", "ts", "location_id"))
    # The last message of a pump and time goes on; those before it are what remains of the day's effective ones.
    last = latest_row(messages.filter("fate is null"), ["factory_num", "ts"], arrival_order(), ["factory_num", "ts", "arrival_day", "location_id"])
    beds = with_order_location(orders(spark, tables_dir)).select("location_id", F.lit(True).alias("_known")).distinct()
    ends = last.join(beds, "location_id", "left").select("arrival_day", F.when(F.col("_known"), "enriched").otherwise("unmatched").alias("fate"))
    n = lambda *fates: F.count_if(F.col("fate").isin(*fates))
    arrived = messages.groupBy("arrival_day").agg(F.count(F.lit(1)).alias("messages"), n("unusable").alias("unusable"), n("other_state").alias("other_state"))
    ended = ends.groupBy("arrival_day").agg(n("unmatched").alias("unmatched"), n("enriched").alias("enriched"))
    unmatched, enriched = F.coalesce("unmatched", F.lit(0)), F.coalesce("enriched", F.lit(0))
    return arrived.join(ended, "arrival_day", "left").select(
        "arrival_day", "messages", "unusable", "other_state",
        (F.col("messages") - F.col("unusable") - F.col("other_state") - unmatched - enriched).alias("superseded"),
        unmatched.alias("unmatched"), enriched.alias("enriched"))
