"""Infusions as the ward sees them: records per infusion, charts per patient, unusual rates, pumps in use.

Every plan scans a pump's readings in order of time through ``operators/scan.py``, so a pump that sends a
third of all readings is spread over many tasks. Patients are looked up for the few rows that a plan
returns, not for every reading, wherever only the first reading of a stretch decides.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.time import DEFAULT_ZONE, local_day, zone_offset_ms
from wardflow.operators.enrich import latest_before, located_facts, with_fact_location
from wardflow.operators.merge import latest_row
from wardflow.operators.monitor import is_numeric_text
from wardflow.operators.scan import fill_forward, materialize, previous_row, row_buckets, time_slot
from wardflow.plans.bedside import with_patient_at
from wardflow.plans.common import pump_detail
from wardflow.plans.detail import dwd_vitals_assembly, orders
from wardflow.plans.reports import alarm_episodes

_DAY_MS = 86_400_000


def _stretches(readings: DataFrame, compared: list[str], begins: Column, slot_ms: int = 60_000) -> DataFrame:
    """``readings`` with ``start_ts``, the time at which the stretch of each one began.

    ``begins`` tells whether a stretch begins at a row; it may read ``_prev``, a struct of the columns
    ``compared`` of the pump's previous reading (null at the first).
    """
    slot = time_slot(F.col("ts"), slot_ms)
    # Both scans go through the same buckets, so the rows are stored and counted only once.
    rows = row_buckets(readings, ["factory_num"], slot)
    rows = previous_row(rows, ["factory_num"], ["ts"], slot, compared, "_prev")
    return fill_forward(rows, ["factory_num"], ["ts"], slot, F.when(begins, F.col("ts")), "start_ts")


def infusion_records(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, gap_ms: int = 60_000) -> DataFrame:
    """One record per infusion: patient, drug, time, volume given, interruptions and alarms.

    A pump's running volume that falls marks a new infusion. A pause of more than ``gap_ms`` between two
    readings of one infusion is an interruption. Drug and patient are those of the first reading.
    """
    place = ["dept_name", "room_no", "bed_no"]
    readings = pump_detail(spark, tables_dir, zone, ["factory_num", "ts", "drug_name", "already_inject_value", *place]).select(
        "factory_num", "ts", "drug_name", *place, F.col("already_inject_value").alias("ml")).filter("ml is not null")
    begins = F.col("_prev").isNull() | (F.col("ml") < F.col("_prev.ml"))
    paused = ~begins & (F.col("ts") - F.col("_prev.ts") > gap_ms)
    infusions = _stretches(readings, ["ts", "ml"], begins).groupBy("factory_num", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
        F.min_by(F.struct("drug_name", *place), "ts").alias("_first"),
        F.max_by("ml", "ts").alias("volume"), F.count_if(paused).alias("interruptions"))
    # Patients and alarms both need the infusions, which are far fewer than the readings.
    infusions = materialize(infusions)
    first = with_fact_location(infusions.select("*", "_first.*", F.col("start_ts").alias("ts")))
    rows = with_patient_at(first.drop("_first", *place), spark, tables_dir)

    # The infusion that an alarm belongs to is the last one begun before it, if that was still running.
    episodes = alarm_episodes(spark, tables_dir, zone).select("factory_num", F.col("start_ts").alias("ts"))
    spans = infusions.select("factory_num", F.col("start_ts").alias("ts"), "end_ts")
    hits = latest_before(episodes, spans, "factory_num", ["end_ts"], ["ts", "end_ts"]).filter("ts <= _found.end_ts")
    alarms = hits.groupBy("factory_num", F.col("_found.ts").alias("start_ts")).agg(F.count(F.lit(1)).alias("alarms"))
    return rows.join(alarms, ["factory_num", "start_ts"], "left").select(
        "factory_num", "start_ts", "end_ts", "readings", "drug_name", "inpati_id", "volume", "interruptions",
        F.coalesce("alarms", F.lit(0)).cast("bigint").alias("alarms"))


def infusion_research_extract(spark: SparkSession, tables_dir: str, secret: bytes | None = None,
                              zone: str = DEFAULT_ZONE) -> DataFrame:
    """Infusions of all patients under pseudonyms, without names, birthdays, beds, devices or dates.

    Pseudonyms are keyed digests: the same ``secret`` gives a patient the same one in every extract, and
    nobody can compute them without it. The secret appears neither in the rows nor in Spark's plans and
    event logs. Without one, a random secret is drawn and forgotten, so that extracts can't be linked.
    """
    key = secret if secret is not None else secrets.token_bytes(32)

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, i.encode(), hashlib.sha256).hexdigest())

    infusions = materialize(infusion_records(spark, tables_dir, zone).filter("inpati_id is not null"))
    first = infusions.groupBy("inpati_id").agg(F.min("start_ts").alias("_since"))
    order = F.struct("ts", "advice_num", "sex_name", "birthday")
    people = latest_row(orders(spark, tables_dir), ["inpati_id"], order, ["inpati_id", "sex_name", "birthday"])
    year = F.substring("birthday", 1, 4)
    people = first.join(people, "inpati_id", "left").select(
        "inpati_id", "_since", pseudonym("inpati_id").alias("person"), "sex_name",
        F.when(year.rlike("^[0-9]{4}$"), year.try_cast("int")).alias("birth_year"))
    return infusions.join(people, "inpati_id").select(
        "person", "sex_name", "birth_year", (F.col("start_ts") - F.col("_since")).alias("since_first_ms"),
        (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"), "drug_name", "volume", "interruptions", "alarms")


def patient_minute_series(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Vital signs and infusion rates of each patient, minute by minute.

    Vital signs are means over the minute; the rate adds up the last one of every pump. Nothing is carried
    over to the next minute.
    """
    signs = ["hr", "rr", "spo2"]
    pumps = located_facts(pump_detail(spark, tables_dir, zone)).select("location_id", "ts", "factory_num", "speed")
    vitals = located_facts(dwd_vitals_assembly(spark, tables_dir, zone)).select("location_id", "ts", *[
        F.when(is_numeric_text(c), F.regexp_extract(c, "[0-9]+", 0).cast("double")).alias(c) for c in signs])
    # Both kinds of rows go through one look-up of the patient in the bed.
    rows = with_patient_at(pumps.unionByName(vitals, allowMissingColumns=True), spark, tables_dir).filter("inpati_id is not null")
    minute = (F.floor(F.col("ts") / F.lit(60_000)) * 60_000).cast("bigint")
    # Sums and counts rather than means, since the rows of a minute are first combined per pump.
    per_pump = rows.groupBy("inpati_id", minute.alias("minute"), "factory_num").agg(
        F.max_by("speed", F.when(F.col("speed").isNotNull(), F.col("ts"))).cast("double").alias("speed"),
        *[F.sum(c).alias(c) for c in signs], *[F.count(c).alias(f"_{c}") for c in signs])
    return per_pump.groupBy("inpati_id", "minute").agg(
        *[F.try_divide(F.sum(c), F.sum(f"_{c}")).alias(c) for c in signs],
        F.count("factory_num").alias("pumps"), F.sum("speed").alias("speed"))


def unusual_infusion_rates(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, gap_ms: int = 60_000,
                           spread: float = 1.5) -> DataFrame:
    """Stretches in which a pump ran far faster than is usual for its drug.

    A drug's limit is its upper quartile plus ``spread`` times the distance between its quartiles. The quartiles
    are exact; they come from the counts of each distinct rate.
    """
    readings = with_fact_location(pump_detail(spark, tables_dir, zone)).select(
        "factory_num", "ts", "location_id", "drug_name", "speed").filter("drug_name is not null and speed is not null")
    upward = Window.partitionBy("drug_name").orderBy("speed")
    rates = readings.groupBy("drug_name", "speed").agg(F.count(F.lit(1)).alias("_n")).select(
        "drug_name", F.col("speed").cast("double").alias("_v"), F.sum("_n").over(upward).alias("_upto"),
        F.sum("_n").over(Window.partitionBy("drug_name")).alias("_all"))
    quartile = lambda q: F.min(F.when(F.col("_upto") * 4 >= F.col("_all") * q, F.col("_v")))
    limits = rates.groupBy("drug_name").agg((quartile(3) + spread * (quartile(3) - quartile(1))).alias("rate_limit"))
    marked = readings.join(limits, "drug_name").withColumn("_high", F.col("speed").cast("double") > F.col("rate_limit"))
    prev = F.col("_prev")
    goes_on = prev.isNotNull() & prev["_high"] & (prev["drug_name"] == F.col("drug_name")) & (F.col("ts") - prev["ts"] <= gap_ms)
    stretches = _stretches(marked, ["ts", "drug_name", "_high"], F.col("_high") & ~F.coalesce(goes_on, F.lit(False)))
    found = stretches.filter("_high").groupBy("factory_num", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.min_by(F.struct("drug_name", "location_id", "rate_limit"), "ts").alias("_first"),
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"))
    rows = with_patient_at(found.select("*", "_first.*", F.col("start_ts").alias("ts")), spark, tables_dir)
    return rows.select("factory_num", "start_ts", "end_ts", "drug_name", "readings", "max_speed", "rate_limit", "inpati_id")


def peak_pumps_in_use(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, valid_ms: int = 60_000) -> DataFrame:
    """The most pumps that each department had infusing at one time, per local day.

    A reading counts until the pump's next one, and for ``valid_ms`` at most. Its time span is cut at midnight.
    Begins and ends at one instant cancel out, so only changes in the number of pumps are scanned.
    """
    trimmed = F.regexp_replace("dept_name", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    # Scans need keys that are never null: a department is "=" and its name, an absent one is empty.
    dept = F.coalesce(F.concat(F.lit("="), trimmed), F.lit("")).alias("_dept")
    readings = pump_detail(spark, tables_dir, zone).select("factory_num", "ts", dept, (-F.col("ts")).alias("_back"))
    # Backwards in time, the previous row is the next reading.
    rows = previous_row(readings, ["factory_num"], ["_back"], time_slot(F.col("_back"), 60_000), ["ts"], "_next")
    end = F.least(F.col("ts") + valid_ms + 1, F.col("_next.ts"))
    offset = zone_offset_ms(zone)
    midnight = (F.floor((F.col("ts") + offset) / F.lit(_DAY_MS)) + 1) * _DAY_MS - offset
    spans = rows.select("factory_num", "_dept", "ts", end.alias("_end"), midnight.cast("bigint").alias("_midnight"))
    whole = F.array(F.struct(F.col("ts").alias("low"), F.least("_end", "_midnight").alias("high")))
    rest = F.array(F.struct(F.col("_midnight").alias("low"), F.col("_end").alias("high")))
    parts = spans.select("factory_num", "_dept", F.inline(F.when(F.col("_end") > F.col("_midnight"), F.concat(whole, rest)).otherwise(whole)))
    parts = parts.withColumn("dt", local_day("low", zone))

    key = ["dt", "_dept"]
    seen = parts.groupBy(*key).agg(F.count_distinct("factory_num").alias("pumps"))
    steps = parts.select(*key, F.inline(F.array(F.struct(F.col("low").alias("at"), F.lit(1).alias("step")),
                                                F.struct(F.col("high").alias("at"), F.lit(-1).alias("step")))))
    steps = steps.groupBy(*key, "at").agg(F.sum("step").alias("step")).filter("step <> 0")
    steps = row_buckets(steps, key, time_slot(F.col("at"), 60_000), name="_b")
    in_use = steps.withColumn("_n", F.sum("step").over(Window.partitionBy(*key, "_b").orderBy("at")))
    buckets = in_use.groupBy(*key, "_b").agg(
        F.sum("step").alias("_sum"), F.max(F.struct("_n", (-F.col("at")).alias("_back"))).alias("_top"))
    before = F.sum("_sum").over(Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    tops = buckets.select(*key, F.struct((F.col("_top._n") + F.coalesce(before, F.lit(0))).alias("n"), F.col("_top._back").alias("back")).alias("_top"))
    peaks = tops.groupBy(*key).agg(F.max("_top").alias("_top"))
    return peaks.join(seen, key).select(
        "dt", F.when(F.col("_dept") != "", F.substr("_dept", F.lit(2))).alias("dept_name"), "pumps",
        F.col("_top.n").alias("peak_pumps"), (-F.col("_top.back")).alias("peak_ts"))
