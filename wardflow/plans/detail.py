"""Detail, dimension and enriched layers: pump detail, alarm flags, vitals, patients per bed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.location import location_id, trim_control
from wardflow.functions.time import DEFAULT_ZONE, processing_time
from wardflow.operators.enrich import (PATIENT_COLUMNS, as_of_join, located_facts, lookup_join,
                                       patient_dimension, with_fact_location, with_order_location)
from wardflow.operators.merge import latest_row
from wardflow.operators.monitor import VITALS_COLUMNS, assemble_vitals
from wardflow.operators.scan import fill_forward, previous_row, time_slot
from wardflow.plans.common import (ARRIVAL, DETAIL_OUT, alarm_flags, effective_records,
                                   pump_detail, table)
from wardflow.sources.topics import arrival_order

SERIES_TAGS = ["host", "port", "factory_num", "equ_type", "equ_num"]
SERIES_VALUES = ["ts", "preset_value", "speed", "already_inject_time", "remain_time",
                 "already_inject_value", "residual", "pressure_value", "pressure_uint", "work_sta",
                 "drug_name", "inject_mode"]


def dwd_pump_detail(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Effective readings keyed by (dt, hh, factory_num, ts), last arrival wins."""
    return pump_detail(spark, tables_dir, zone)


def dwd_alarm_flags(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each alarm word as 32 flags, keyed by (dt, hh, factory_num, alarm_type, ts)."""
    return alarm_flags(spark, tables_dir, zone)


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "inpatient_orders")


def dim_patient_by_bed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patient per hashed bed location: the latest order by (ts, advice_num)."""
    return patient_dimension(orders(spark, tables_dir))


def _enriched_pump(spark: SparkSession, tables_dir: str, zone: str, proc_time: str | None) -> DataFrame:
    detail = located_facts(pump_detail(spark, tables_dir, zone))
    dim = patient_dimension(orders(spark, tables_dir))
    joined = lookup_join(detail, dim)
    return joined.select("location_id", *DETAIL_OUT, processing_time(proc_time).alias("proc_time"),
                         *PATIENT_COLUMNS)


def dws_pump_with_patient(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                          proc_time: str | None = None) -> DataFrame:
    """Effective pump readings with the patient now in their bed (inner join)."""
    return _enriched_pump(spark, tables_dir, zone, proc_time)


def dwd_vitals_assembly(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One vitals row per (dt, equ_id, ts), assembled from fragments by latest non-null value."""
    return assemble_vitals(table(spark, tables_dir, "monitor_fragments"), zone)


def dws_vitals_with_patient(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                            proc_time: str | None = None) -> DataFrame:
    """Assembled vitals rows with the patient now in their bed (inner join)."""
    vitals = located_facts(dwd_vitals_assembly(spark, tables_dir, zone))
    dim = patient_dimension(orders(spark, tables_dir))
    joined = lookup_join(vitals, dim)
    return joined.select("location_id", *VITALS_COLUMNS,
                         processing_time(proc_time).alias("proc_time"), *PATIENT_COLUMNS)


def pump_series_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective readings as points of one series per pump: series, five tags, twelve values."""
    rec = effective_records(spark, tables_dir, distinct=True)
    return _points(rec).select("series", *SERIES_TAGS, *SERIES_VALUES)


def _points(rec: DataFrame) -> DataFrame:
    e = F.col
    return rec.filter(e("factoryNum").isNotNull() & e("ts").isNotNull()).select(
        *ARRIVAL, e("tableName").alias("series"), e("host"), e("port"),
        e("factoryNum").alias("factory_num"), e("equType").alias("equ_type"),
        e("equNum").alias("equ_num"), e("ts"), e("presetValue").alias("preset_value"), e("speed"),
        e("alreadyInjectTime").alias("already_inject_time"), e("remainTime").alias("remain_time"),
        e("alreadyInjectValue").alias("already_inject_value"), e("residual"),
        e("pressureValue").alias("pressure_value"), e("pressureUint").alias("pressure_uint"),
        e("workSta").alias("work_sta"), e("drugName").alias("drug_name"),
        e("injectMode").alias("inject_mode"))


def pump_series_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five tags per series, from the series' first point in arrival order."""
    pts = _points(effective_records(spark, tables_dir, distinct=False))
    first = pts.groupBy("series").agg(F.min_by(F.struct(*SERIES_TAGS), arrival_order()).alias("_t"))
    return first.select("series", *[F.col(f"_t.{c}").alias(c) for c in SERIES_TAGS])


def running_pumps_by_patient(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per pump, the patient and rate of its latest enriched effective reading."""
    dws = _enriched_pump(spark, tables_dir, zone, proc_time="")
    cols = ["factory_num", "ts", "inpati_id", "p_name", "drug_name", "speed",
            "already_inject_value", "remain_time"]
    return latest_row(dws, ["factory_num"], F.col("ts"), cols)


def pump_patient_as_of(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE,
                       slot_ms: int = 60_000) -> DataFrame:
    """Each effective reading with the patient who held its bed at the reading's own time."""
    detail = with_fact_location(pump_detail(spark, tables_dir, zone))
    located = with_order_location(orders(spark, tables_dir))
    joined = as_of_join(detail, located, fact_order=["factory_num"], slot_ms=slot_ms)
    return joined.select("location_id", *DETAIL_OUT, *PATIENT_COLUMNS)


def _located_orders_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = orders(spark, tables_dir).dropDuplicates()
    return with_order_location(o)


def _order_scan_order() -> list[str]:
    return ["ts", "advice_num", "_tb"]


def dim_patient_changes(spark: SparkSession, tables_dir: str, slot_ms: int = 60_000) -> DataFrame:
    """Change feed of the bed dimension as orders arrive in (ts, advice_num) order."""
    o = _located_orders_once(spark, tables_dir).withColumn("_tb", F.struct(*PATIENT_COLUMNS, "dt"))
    d = previous_row(o, ["location_id"], _order_scan_order(), time_slot(F.col("ts"), slot_ms),
                     PATIENT_COLUMNS, name="_prev")
    cur = F.struct(*PATIENT_COLUMNS)
    tag = lambda k, r: F.struct(F.lit(k).alias("row_kind"), r.alias("row"))
    ch = (F.when(F.col("_prev").isNull(), F.array(tag("+I", cur)))
          .when(~F.col("_prev").eqNullSafe(cur), F.array(tag("-U", F.col("_prev")), tag("+U", cur))))
    out = d.select("ts", "location_id", F.explode(ch).alias("_c"))
    return out.select("ts", F.col("_c.row_kind").alias("row_kind"), "location_id",
                      *[F.col(f"_c.row.{c}").alias(c) for c in PATIENT_COLUMNS])


def bed_occupancy_intervals(spark: SparkSession, tables_dir: str,
                            slot_ms: int = 60_000) -> DataFrame:
    """Consecutive patient occupancies per bed location derived from the order history."""
    o = _located_orders_once(spark, tables_dir).withColumn("_tb", F.struct(*PATIENT_COLUMNS, "dt"))
    d = previous_row(o, ["location_id"], _order_scan_order(), time_slot(F.col("ts"), slot_ms),
                     ["inpati_id"], name="_prev")
    starts = d.withColumn("_start", F.when(
        F.col("_prev").isNull() | (F.col("_prev.inpati_id") != F.col("inpati_id")),
        F.struct(*[F.col(c) for c in _order_scan_order()])))
    filled = fill_forward(starts, ["location_id"], _order_scan_order(),
                          time_slot(F.col("ts"), slot_ms), F.col("_start"), "_occ")
    occ = filled.groupBy("location_id", "_occ", "inpati_id").agg(
        F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("location_id").orderBy("_occ")
    return occ.select("location_id", "inpati_id", F.col("_occ.ts").alias("start_ts"),
                      F.lead(F.col("_occ.ts")).over(w).alias("end_ts"),
                      F.col("orders").cast("bigint").alias("orders"))


def _triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = orders(spark, tables_dir).select(F.col("depart_code").alias("dept"),
                                         F.col("inpward_room").alias("room"),
                                         F.col("inpward_bedno").alias("bed"))
    p = table(spark, tables_dir, "pump_frames").select(
        F.col("deptName").alias("dept"), F.col("roomNo").alias("room"), F.col("bedNo").alias("bed"))
    m = table(spark, tables_dir, "monitor_fragments").select(
        F.col("deptName").alias("dept"), F.col("roomNo").alias("room"), F.col("bedNo").alias("bed"))
    return o.unionByName(p).unionByName(m).dropna().distinct()


def bed_location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw bed triple seen in orders, pump frames and monitor fragments, with its id."""
    return _triples(spark, tables_dir).withColumn("location_id", location_id("dept", "room", "bed"))


def location_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed bed triples whose hashed ids collide with another triple's."""
    t = _triples(spark, tables_dir).select(trim_control("dept").alias("dept"),
                                           trim_control("room").alias("room"),
                                           trim_control("bed").alias("bed")).distinct()
    t = t.withColumn("location_id", location_id("dept", "room", "bed"))
    n = t.groupBy("location_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return t.join(n, "location_id").select("location_id", "dept", "room", "bed", "n")
