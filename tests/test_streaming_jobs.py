"""Streaming forms of the warehouse jobs give the batch results; enrichment sees the dimension of its batch."""

import glob
import os

from pyspark.sql import functions as F

from compare import diff
from wardflow.operators.alarms import ALARM_RECORD_FIELDS
from wardflow.operators.envelope import EFFECTIVE_FIELDS
from wardflow.plans import detail, streams
from wardflow.plans.common import ARRIVAL, effective_records
from wardflow.sources.topics import RAW_TOPIC_SCHEMA, read_topic_stream
from wardflow.streaming import jobs


def _topic(spark, df, folder, pieces=3):
    """Land rows (with arrival columns and a JSON ``value``) as a topic folder, in a few files."""
    df = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for i in range(pieces):
        df.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).schema


def test_detail_from_effective_topic(spark, sf001, scratch):
    rec = effective_records(spark, sf001, distinct=True)
    topic = rec.select(*ARRIVAL, F.to_json(F.struct(*EFFECTIVE_FIELDS)).alias("value"))
    schema = _topic(spark, topic, f"{scratch}/effective")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/effective")
    jobs.pump_detail_stream(src, f"{scratch}/dwd", f"{scratch}/ck", available_now=True).awaitTermination()
    got = jobs.pump_detail_writer(f"{scratch}/dwd").state(spark).collect()
    assert not diff(got, detail.dwd_pump_detail(spark, sf001).collect())


def test_alarm_flags_from_alarm_topic(spark, sf001, scratch):
    stamped = streams.run_stamped_messages(spark, sf001, with_data=True).withColumn(
        "startDateTime", F.lit("x"))
    from wardflow.operators.alarms import unpivot_alarms
    words = unpivot_alarms(stamped, keep=ARRIVAL + ["startDateTime"])
    topic = words.select(*ARRIVAL, F.to_json(F.struct(*ALARM_RECORD_FIELDS)).alias("value"))
    schema = _topic(spark, topic, f"{scratch}/alarms")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/alarms")
    jobs.alarm_flags_stream(src, f"{scratch}/dwd", f"{scratch}/ck", available_now=True).awaitTermination()
    got = jobs.alarm_flags_writer(f"{scratch}/dwd").state(spark).collect()
    assert not diff(got, detail.dwd_alarm_flags(spark, sf001).collect())


def test_enrichment_uses_dimension_of_its_batch(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/inpatient_orders.parquet")
    _topic(spark, orders, f"{scratch}/orders_src", 1)
    ostream = spark.readStream.schema(orders.schema).parquet(f"{scratch}/orders_src")
    jobs.orders_and_dimension_stream(ostream, f"{scratch}/orders", f"{scratch}/beds", f"{scratch}/ck_o",
                                     available_now=True).awaitTermination()
    det = detail.dwd_pump_detail(spark, sf001)
    schema = _topic(spark, det, f"{scratch}/detail")
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/detail")
    jobs.pump_with_patient_stream(src, f"{scratch}/orders", f"{scratch}/dws", f"{scratch}/ck_d",
                                  available_now=True, dim_base=f"{scratch}/beds").awaitTermination()
    got = jobs.pump_with_patient_writer(f"{scratch}/dws").state(spark).drop("proc_time")
    want = detail.dws_pump_with_patient(spark, sf001, proc_time="").drop("proc_time")
    assert not diff(got.select(*want.columns).collect(), want.collect())


def test_vitals_stream_and_enriched_revisions(spark, sf001, scratch):
    frags = spark.read.parquet(f"{sf001}/monitor_fragments.parquet")
    schema = _topic(spark, frags, f"{scratch}/frags", 3)
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/frags")
    jobs.vitals_stream(src, f"{scratch}/vitals", f"{scratch}/ck_v", available_now=True).awaitTermination()
    writer = jobs.vitals_writer(f"{scratch}/vitals")
    assert not diff(writer.state(spark).collect(), detail.dwd_vitals_assembly(spark, sf001).collect())
    orders = spark.read.parquet(f"{sf001}/inpatient_orders.parquet")
    orders.coalesce(1).write.parquet(f"{scratch}/orders_src")
    jobs.orders_stream(spark.readStream.schema(orders.schema).parquet(f"{scratch}/orders_src"),
                       f"{scratch}/orders", f"{scratch}/ck_o", available_now=True).awaitTermination()
    jobs.vitals_with_patient_stream(spark, writer.feed_path, f"{scratch}/orders", f"{scratch}/dws",
                                    f"{scratch}/ck_w", available_now=True).awaitTermination()
    got = jobs.vitals_with_patient_writer(f"{scratch}/dws").state(spark).drop("proc_time")
    want = detail.dws_vitals_with_patient(spark, sf001, proc_time="").drop("proc_time")
    assert not diff(got.select(*want.columns).collect(), want.collect())


def test_series_export_over_jdbc(spark, sf001, scratch):
    # An in-memory database inside this JVM; nothing listens on a port.
    url = "jdbc:derby:memory:wardflow_series;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    msgs = spark.read.parquet(f"{sf001}/pump_messages.parquet").distinct()
    msgs.coalesce(1).write.parquet(f"{scratch}/topic")
    src = read_topic_stream(spark, f"{scratch}/topic", RAW_TOPIC_SCHEMA)
    jobs.series_export_stream(src, url, f"{scratch}/ck", props, table="pump_points",
                              available_now=True).awaitTermination()
    got = spark.read.jdbc(url, "pump_points", properties=props)
    want = detail.pump_series_points(spark, sf001)
    assert got.count() == want.count()
    g = {(r.factoryNum if "factoryNum" in r else r.FACTORYNUM) for r in got.collect()}
    assert g == {r.factory_num for r in want.select("factory_num").collect()}


def test_envelope_stream_declares_watermark(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/pump_messages.parquet")
    msgs.coalesce(1).write.parquet(f"{scratch}/topic")
    env = jobs.envelope_stream(read_topic_stream(spark, f"{scratch}/topic", RAW_TOPIC_SCHEMA), "1 second")
    q = (env.writeStream.format("parquet").option("path", f"{scratch}/env")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    progress = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
    assert progress and "watermark" in progress[-1].get("eventTime", {})
    from wardflow.operators.envelope import parse_envelopes
    assert spark.read.parquet(f"{scratch}/env").count() == parse_envelopes(msgs).filter("is_object").count()


def test_series_tags_created_on_first_use(spark, sf001, scratch):
    url = "jdbc:derby:memory:wardflow_tags;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    msgs = spark.read.parquet(f"{sf001}/pump_messages.parquet")
    for i in range(2):
        msgs.filter(F.pmod(F.col("msg_offset"), F.lit(2)) == i).coalesce(1).write.mode("append").parquet(
            f"{scratch}/topic")
    src = read_topic_stream(spark, f"{scratch}/topic", RAW_TOPIC_SCHEMA, max_files_per_trigger=1)
    jobs.series_export_stream(src, url, f"{scratch}/ck", props, available_now=True,
                              tags_base=f"{scratch}/tags").awaitTermination()
    tags = jobs.series_tags_writer(f"{scratch}/tags").state(spark)
    want = detail.pump_series_tags(spark, sf001)
    got = tags.select(F.col("tableName").alias("series"), "host", "port", F.col("factoryNum").alias("factory_num"),
                      F.col("equType").alias("equ_type"), F.col("equNum").alias("equ_num"))
    assert not diff(got.collect(), want.collect())


def test_read_until_watermark_stream(spark, sf001, scratch):
    from wardflow.plans import keyed
    frames = spark.read.parquet(f"{sf001}/pump_frames.parquet").distinct()
    # One file per 60-second commit of the first part of the week, replayed in commit order.
    commits = frames.withColumn("c", F.floor(F.unix_seconds("broker_ts") / 60))
    firsts = sorted(r.c for r in commits.select("c").distinct().orderBy("c").limit(40).collect())
    for c in firsts:
        commits.filter(F.col("c") == c).drop("c").coalesce(1).write.mode("append").parquet(f"{scratch}/frames")
    staged = spark.read.parquet(f"{scratch}/frames")
    tables = f"{scratch}/tables"
    staged.write.parquet(f"{tables}/pump_frames.parquet")
    bound = int(staged.agg(F.percentile_approx("ts", 0.3)).first()[0])
    with open(max(glob.glob(f"{scratch}/frames/*.parquet"), key=os.path.getmtime), "wb") as last:
        last.write(b"spoiled for this test: a stream that reads on fails here")
    src = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/frames")
    jobs.read_until_watermark_stream(src, bound, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/rows").drop("batch")
    want = keyed.read_until_watermark(spark, tables, bound)
    assert not diff(got.select(*want.columns).collect(), want.collect())
