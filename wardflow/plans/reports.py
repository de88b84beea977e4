"""Operational reports over the landed and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.text import is_blank
from wardflow.functions.time import DEFAULT_ZONE, local_day, local_hour
from wardflow.operators.alarms import raised_bits, raised_flags
from wardflow.operators.enrich import with_fact_location, with_order_location
from wardflow.operators.merge import latest_row
from wardflow.operators.monitor import VITALS_COLUMNS, VITAL_SIGNS, assemble_vitals, is_numeric_text
from wardflow.operators.pump import FIELD_TYPES, WIRE_NAMES
from wardflow.operators.scan import running_position, time_slot
from wardflow.plans.common import alarm_flags, once, parsed_messages, pump_detail, table
from wardflow.plans.detail import _enriched_pump, orders
from wardflow.sources.topics import arrival_order


def _usable_with_ts(spark: SparkSession, tables_dir: str, extra: list | None = None) -> DataFrame:
    """Messages once (narrow), parsed, with data, non-null factory number and an integer ts.

    Columns: partition_id, msg_offset, broker_ts, factory_num, ts and ``extra``.
    """
    p = parsed_messages(spark, tables_dir)
    usable = p.filter(F.col("is_object") & F.col("data").isNotNull()
                      & F.col("data").getItem("factoryNum").isNotNull() & F.col("ts").isNotNull())
    return once(usable, ["partition_id", "msg_offset", "broker_ts",
                         F.col("data").getItem("factoryNum").alias("factory_num"), "ts", *(extra or [])])


def pump_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload field and ts: how often it is present, null, blank, or not convertible."""
    p = parsed_messages(spark, tables_dir).filter(F.col("is_object") & F.col("data").isNotNull())
    # A key present with a JSON null is a map entry whose value is null.
    fields = []
    for w in WIRE_NAMES:
        present = F.array_contains(F.map_keys("data"), w)
        val = F.col("data").getItem(w)
        fields.append((w, present, val, FIELD_TYPES[w]))
    # A null ts text is either an absent key or a JSON null; only those rows need the key list.
    env_present = F.when(F.col("ts_text").isNotNull(), F.lit(True)).otherwise(
        F.array_contains(F.json_object_keys("value"), "ts"))
    fields.append(("ts", env_present, F.col("ts_text"), "bigint"))
    # Per message, four indicators per field; replays are removed on these narrow rows.
    flags = []
    for i, (w, present, val, t) in enumerate(fields):
        blank = val.isNotNull() & is_blank(val)
        bad = (val.isNotNull() & ~is_blank(val) & val.try_cast(t).isNull()) if t != "string" \
            else F.lit(False)
        flags += [present.alias(f"p{i}"), (present & val.isNull()).alias(f"n{i}"),
                  (present & blank).alias(f"b{i}"), (present & bad).alias(f"x{i}")]
    per_message = once(p, ["partition_id", "msg_offset", *flags])
    one = per_message.agg(*[F.count_if(F.col(f"{k}{i}")).alias(f"{k}{i}")
                            for i in range(len(fields)) for k in "pnbx"])
    rows = F.array(*[F.struct(F.lit(w).alias("field"), F.col(f"p{i}").alias("present"),
                              F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"),
                              F.col(f"x{i}").alias("bad")) for i, (w, *_) in enumerate(fields)])
    return one.select(F.inline(rows)).select(
        "field", *[F.col(c).cast("bigint").alias(c) for c in ("present", "nulls", "blanks", "bad")])


def approx_distinct_pumps_by_hour(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pumps per local day and hour (HyperLogLog++, relative error ``rsd``)."""
    u = _usable_with_ts(spark, tables_dir)
    return (u.groupBy(local_day("ts", zone).alias("dt"), local_hour("ts", zone).alias("hh"))
            .agg(F.approx_count_distinct("factory_num", rsd).alias("pumps")))


def approx_speed_quantiles_by_drug(spark: SparkSession, tables_dir: str, accuracy: int = 10_000,
                                   zone: str = DEFAULT_ZONE) -> DataFrame:
    """Median, 90th and 99th percentile rate per drug (rank error at most 1/accuracy)."""
    d = pump_detail(spark, tables_dir, zone).filter(F.col("speed").isNotNull())
    q = d.groupBy("drug_name").agg(
        F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("drug_name", *[F.col("_q")[i].cast("float").alias(n)
                                   for i, n in enumerate(["p50", "p90", "p99"])])


def pump_hourly_summary(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per pump and local hour: readings, mean rate, peak pressure, largest volume infused so far."""
    d = pump_detail(spark, tables_dir, zone)
    return d.groupBy("factory_num", "dt", "hh").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.col("speed").cast("double")).alias("avg_speed"),
        F.max("pressure_value").alias("max_pressure"),
        F.max("already_inject_value").alias("max_inject_value"))


def alarm_flag_daily_counts(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """How often each alarm flag was raised per local day and alarm word."""
    flags = raised_flags(alarm_flags(spark, tables_dir, zone), ["dt", "alarm_type"])
    return flags.groupBy("dt", "alarm_type", "flag").agg(F.count(F.lit(1)).alias("raised"))


def alarm_episodes(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stretches of consecutive readings in which a pump held an alarm flag raised."""
    return episodes_of_flags(spark, tables_dir, zone)


def episodes_of_flags(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                      slot_ms: int = 60_000, with_location: bool = False) -> DataFrame:
    """Alarm episodes, with the ``location_id`` of their first reading on request.

    Gaps and islands: a row's position among all rows of its pump and word,
    minus its position among the rows with that flag raised, is constant
    within an episode.  Both positions are bucketed running counts.
    """
    key, place = ["factory_num", "alarm_type"], ["location_id"] if with_location else []
    flags = alarm_flags(spark, tables_dir, zone)
    rows = (with_fact_location(flags) if with_location else flags).select(*key, "ts", *place, raised_bits().alias("_raised"))
    slot = time_slot(F.col("ts"), slot_ms)
    pos = running_position(rows, key, ["ts"], slot, "_p")
    raised = raised_flags(pos.filter("_raised <> 0"), key + ["ts", "_p", *place], "_raised")
    rpos = running_position(raised, key + ["flag"], ["ts"], slot, "_r")
    return (rpos.groupBy(*key, "flag", (F.col("_p") - F.col("_r")).alias("_island"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("rows"), *[F.min_by(c, "ts").alias(c) for c in place])
            .select(*key, F.col("flag").cast("int").alias("flag"), "start_ts", "end_ts",
                    F.col("rows").cast("bigint").alias("rows"), *place))


def patient_infusion_daily(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per patient stay, local day and drug: enriched readings, time range and largest volume."""
    dws = _enriched_pump(spark, tables_dir, zone, proc_time="")
    return dws.groupBy("inpati_id", "dt", "drug_name").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.max("already_inject_value").alias("max_inject_value"))


def unmatched_pump_readings(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Effective readings lost by the inner patient join, per local day and department."""
    detail = with_fact_location(pump_detail(spark, tables_dir, zone))
    beds = with_order_location(orders(spark, tables_dir)).select("location_id").distinct()
    lost = detail.join(beds, "location_id", "left_anti")
    return lost.groupBy("dt", "dept_name").agg(F.count(F.lit(1)).alias("unmatched"))


def late_arrival_profile(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                         late_ms: int = 60_000) -> DataFrame:
    """Per pump and local day: messages, how many reached the broker over a minute late, worst delay."""
    u = _usable_with_ts(spark, tables_dir)
    lateness = F.unix_millis("broker_ts") - F.col("ts")
    return (u.groupBy("factory_num", local_day("ts", zone).alias("dt"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(lateness > late_ms).alias("late"),
                 F.max(lateness).alias("max_lateness_ms")))


def redelivery_report(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per pump and local day: messages, distinct message texts, and repeats of earlier content.

    Texts are compared through their SHA-256 digest, which keeps the shuffle
    narrow without merging different texts.
    """
    u = _usable_with_ts(spark, tables_dir, [F.sha2("value", 256).alias("digest")])
    g = u.groupBy("factory_num", local_day("ts", zone).alias("dt")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("digest").alias("distinct_values"))
    return g.select("factory_num", "dt", "messages", "distinct_values",
                    (F.col("messages") - F.col("distinct_values")).alias("redelivered"))


def device_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pump's latest message by its own clock, with its state, bed and drug, and message count."""
    d = F.col("data")
    u = _usable_with_ts(spark, tables_dir, [
        d.getItem("state").alias("state"), d.getItem("deptName").alias("dept_name"),
        d.getItem("roomNo").alias("room_no"), d.getItem("bedNo").alias("bed_no"),
        d.getItem("drugName").alias("drug_name")])
    row = F.struct("ts", "state", "dept_name", "room_no", "bed_no", "drug_name")
    g = u.groupBy("factory_num").agg(
        F.max_by(row, F.struct(F.col("ts"), arrival_order())).alias("_r"),
        F.count(F.lit(1)).alias("messages"))
    return g.select("factory_num", "_r.*", "messages")


def vitals_completeness(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per monitor and local day: assembled readings, and those with all five vitals numeric."""
    v = assemble_vitals(table(spark, tables_dir, "monitor_fragments"), zone)
    complete = F.lit(True)
    for c in VITAL_SIGNS:
        complete = complete & is_numeric_text(c)
    return v.groupBy("equ_id", "dt").agg(F.count(F.lit(1)).alias("readings"),
                                         F.count_if(complete).alias("complete"))


def vitals_latest_by_monitor(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each monitor's assembled vitals row with the greatest reading time."""
    v = assemble_vitals(table(spark, tables_dir, "monitor_fragments"), zone)
    return latest_row(v, ["equ_id"], F.col("ts"), VITALS_COLUMNS)


def _numeric(c: str):
    """Vital as an integer when its text, trimmed of white space, is ASCII digits; else null."""
    return F.when(is_numeric_text(c), F.regexp_replace(F.col(c), r"\p{IsWhite_Space}", "")
                  .try_cast("int"))


def vitals_hourly_stats(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                        low_spo2: int = 90) -> DataFrame:
    """Per monitor and local hour of the assembled readings: count, mean heart rate, lowest SpO2,
    and readings whose SpO2 is under ``low_spo2``.  Only numeric vitals enter the statistics."""
    v = assemble_vitals(table(spark, tables_dir, "monitor_fragments"), zone)
    hr, spo2 = _numeric("hr"), _numeric("spo2")
    return v.groupBy("equ_id", "dt", local_hour("ts", zone).alias("hh")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(hr.cast("double")).alias("avg_hr"),
        F.min(spo2).alias("min_spo2"), F.count_if(spo2 < low_spo2).alias("low_spo2_readings"))


def ward_infusion_daily(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local day and department of the effective-reading detail: readings, distinct pumps,
    distinct drugs and mean rate."""
    d = pump_detail(spark, tables_dir, zone)
    return d.groupBy("dt", "dept_name").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("factory_num").alias("pumps"),
        F.count_distinct("drug_name").alias("drugs"),
        F.avg(F.col("speed").cast("double")).alias("avg_speed"))
