"""Streaming jobs of the telemetry warehouse.

Each job reads a topic (a broker topic, or a landing folder followed as a
file stream), applies the same transforms as the batch plans to each
micro-batch, and writes with a checkpoint so that a restart neither loses
nor repeats rows.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from wardflow.functions.text import not_blank
from wardflow.functions.time import commit_of, DEFAULT_ZONE, local_day, processing_time, time_label
from wardflow.operators.alarms import (ALARM_RECORD_FIELDS, decode_alarm_bits, FLAG_COLUMNS,
                                       unpivot_alarms)
from wardflow.operators.enrich import (located_facts, lookup_join, ORDER_COLUMNS, PATIENT_COLUMNS,
                                       patient_dimension, with_fact_location, with_order_location)
from wardflow.operators.envelope import (EFFECTIVE_FIELDS, envelope_rows, filter_effective,
                                         quarantine_reason,
                                         flatten_envelope_windowed, normalize_effective,
                                         parse_envelopes, project_effective_detail)
from wardflow.operators.merge import (latest_row, merge_aggregate_carry, merge_ignore_delete,
                                      merge_latest_by_arrival, merge_partial_update_carry)
from wardflow.operators.monitor import VITALS_COLUMNS, VITALS_KEY, vitals_rows
from wardflow.operators.pump import (DETAIL_COLUMNS, FIELD_TYPES, PAYLOAD_COLUMNS,
                                     payload_from_frame, PUMP_FIELDS, STATE_COLUMNS)
from wardflow.operators.upkeep import compact_small_files
from wardflow.plans.landing import archive_lines, ods_pump_rows
from wardflow.sinks.outputs import change_events, sink_bucketed, sink_hourly_archive, sink_jdbc
from wardflow.sources.topics import ARRIVAL_COLUMNS, arrival_order, each_message_once, insert_values
from wardflow.streaming.keyed import keyed_upsert_stream, KeyedTableWriter
from wardflow.streaming.runs import stamp_runs_stream

ARRIVAL = list(ARRIVAL_COLUMNS)
ODS_KEY = ["dt", "hh", "factory_num", "ts"]
ODS_COLUMNS = PAYLOAD_COLUMNS + ["host", "port", "code", "header", "ts", "dt", "hh"]


def _trigger(w, trigger_seconds, available_now):
    if available_now:
        return w.trigger(availableNow=True)
    if not trigger_seconds:
        return w
    return w.trigger(processingTime=f"{int(round(trigger_seconds * 1000))} milliseconds")


def ods_pump_writer(base_path: str, zone: str = DEFAULT_ZONE) -> KeyedTableWriter:
    """Keyed ODS pump table: key (dt, hh, factory_num, ts), last arrival wins, partitioned by dt, hh."""
    def fold(changes: DataFrame) -> DataFrame:
        return latest_row(changes, ODS_KEY, arrival_order(), ODS_COLUMNS + ARRIVAL)

    return KeyedTableWriter(base_path, ODS_KEY, ODS_COLUMNS, fold, ["dt", "hh"])


def ods_pump_upsert_stream(messages: DataFrame, base_path: str, checkpoint: str,
                           zone: str = DEFAULT_ZONE, trigger_seconds: int = 60,
                           available_now: bool = False) -> StreamingQuery:
    """Land pump envelopes into the keyed ODS table, one commit per micro-batch."""
    writer = ods_pump_writer(base_path, zone)
    return keyed_upsert_stream(messages, lambda b: ods_pump_rows(parse_envelopes(b), zone), writer,
                               checkpoint, trigger_seconds, available_now)


def daily_state_writer(base_path: str, feed: str = "commit", compact_every: int = 5,
                       commit_seconds: int | None = None) -> KeyedTableWriter:
    """Daily pump state: key (dt, factory_num), greatest ts wins (ties to later arrival), with a feed.

    With ``commit_seconds``, changes belong to intervals of broker time, however the frames are batched.
    """
    order = F.struct(F.col("ts").alias("_ts"), arrival_order().alias("_arr"))
    return KeyedTableWriter(base_path, ["dt", "factory_num"], STATE_COLUMNS,
                            lambda ch: latest_row(ch, ["dt", "factory_num"], order, STATE_COLUMNS + ARRIVAL),
                            ["dt"], feed=feed, compact_every=compact_every, order=order,
                            interval=commit_of("broker_ts", commit_seconds) if commit_seconds else None)


def frame_state_rows(frames: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily-state rows of flat frames (null factory number or time skipped), with arrival columns."""
    return frames.filter(F.col("factoryNum").isNotNull() & F.col("ts").isNotNull()).select(
        *ARRIVAL, *payload_from_frame(), F.col("ts"), local_day("ts", zone).alias("dt"))


def daily_state_stream(frames: DataFrame, base_path: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                       trigger_seconds: int = 60, available_now: bool = False,
                       writer: KeyedTableWriter | None = None) -> StreamingQuery:
    """Merge pump frames into the daily state per commit; ``writer`` chooses the change feed."""
    return keyed_upsert_stream(frames, lambda b: frame_state_rows(b, zone),
                               writer or daily_state_writer(base_path), checkpoint, trigger_seconds,
                               available_now)


def daily_aggregate_writer(base_path: str, functions: dict[str, str] | None = None) -> KeyedTableWriter:
    """Daily pump aggregates: each column with its own function, others their latest non-null value."""
    functions = functions or {"speed": "max", "already_inject_value": "sum"}
    types = {stored: kind for _, stored, kind in PUMP_FIELDS} | {"ts": "bigint", "dt": "string"}
    order = F.struct(F.col("ts").alias("_ts"), arrival_order().alias("_arr"))
    return KeyedTableWriter(
        base_path, ["dt", "factory_num"], STATE_COLUMNS,
        lambda ch: merge_aggregate_carry(ch, ["dt", "factory_num"], order, STATE_COLUMNS, functions, types), ["dt"])


def daily_aggregate_stream(frames: DataFrame, base_path: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                           trigger_seconds: int = 60, available_now: bool = False,
                           replay_horizon: str | None = None) -> StreamingQuery:
    """Merge pump frames into the daily aggregates per commit; a frame that is read again counts once."""
    return keyed_upsert_stream(each_message_once(frames, replay_horizon), lambda b: frame_state_rows(b, zone),
                               daily_aggregate_writer(base_path), checkpoint, trigger_seconds, available_now)


def follow_feed(spark, feed_path: str, checkpoint: str, sink_path: str, consumer: str | None = None,
                available_now: bool = True, after_commit: int | None = None) -> StreamingQuery:
    """Deliver a stored change feed to ``sink_path`` as a stream, resuming from ``checkpoint``.

    A named consumer keeps its own progress folder below ``checkpoint``, so two
    consumers advance independently and a restarted one continues where it
    stopped.  ``after_commit`` starts the feed after a commit: reads that
    begin from a state at a commit, a time or a compaction then follow only
    later changes.
    """
    feed = spark.readStream.schema(spark.read.parquet(feed_path).schema).parquet(feed_path).drop("write")
    if after_commit is not None:
        feed = feed.filter(F.col("commit_id") > F.lit(after_commit))
    ck = f"{checkpoint.rstrip('/')}/{consumer}" if consumer else checkpoint
    w = feed.writeStream.format("parquet").option("checkpointLocation", ck).option("path", sink_path)
    return _trigger(w, None, available_now).start()


def read_full_then_follow(spark, writer: KeyedTableWriter, checkpoint: str, sink_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Emit the table's current state as ``+I`` rows, then follow the changes of later commits.

    The state is emitted only when the reader starts without saved progress;
    a restarted reader resumes the feed from its checkpoint.
    """
    latest = writer.changes(spark).agg(F.max("commit_id")).first()[0] or 0
    try:
        spark.read.parquet(f"{checkpoint.rstrip('/')}/_start")
        started = True
    except AnalysisException:
        started = False
    if not started:
        (writer.state(spark).select(F.lit(latest).cast("bigint").alias("commit_id"),
                                    F.lit("+I").alias("row_kind"), *writer.columns)
         .write.mode("append").parquet(f"{sink_path.rstrip('/')}/initial"))
        (spark.range(1).select(F.lit(latest).cast("bigint").alias("commit_id"))
         .write.mode("overwrite").parquet(f"{checkpoint.rstrip('/')}/_start"))
    start = spark.read.parquet(f"{checkpoint.rstrip('/')}/_start").first()[0]
    return follow_feed(spark, writer.feed_path, f"{checkpoint.rstrip('/')}/feed",
                       f"{sink_path.rstrip('/')}/changes", available_now=available_now,
                       after_commit=start)


def raw_archive_stream(messages: DataFrame, path: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                       trigger_seconds: int = 180, available_now: bool = False,
                       max_bytes_per_file: int = 100 * 1024 * 1024,
                       replay_horizon: str | None = None) -> StreamingQuery:
    """Archive each raw line once, unchanged, in the ``day=yyyyMMdd/hour=HH`` folder of its event time.

    Files roll with each commit (``trigger_seconds``) and when they reach ``max_bytes_per_file``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        sink_hourly_archive(archive_lines(batch, zone, ("partition_id", "msg_offset")), path, batch_id, max_bytes_per_file)

    w = each_message_once(messages, replay_horizon).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def effective_records_stream(messages: DataFrame) -> DataFrame:
    """Normalised effective readings of a message stream, as JSON text in ``value``."""
    rec = normalize_effective(filter_effective(parse_envelopes(messages))).select(*EFFECTIVE_FIELDS)
    return rec.select(F.to_json(F.struct(*EFFECTIVE_FIELDS)).alias("value"))


def alarm_records_stream(messages: DataFrame, zone: str = DEFAULT_ZONE,
                         replay_horizon: str | None = None) -> DataFrame:
    """Run-stamped alarm word records of a message stream (state per pump kept across batches)."""
    p = parse_envelopes(messages)
    usable = p.filter(not_blank("value") & F.col("is_object") & F.col("data").isNotNull()
                      & F.col("data").getItem("factoryNum").isNotNull())
    rows = usable.select(*ARRIVAL, "data", F.coalesce(F.col("ts"), F.lit(0).cast("bigint")).alias("ts"),
                         F.col("data").getItem("factoryNum").alias("factory_num"))
    stamped = stamp_runs_stream(rows, replay_horizon=replay_horizon).withColumn(
        "startDateTime", time_label("run_start", "yyyyMMddHHmmss", zone))
    return unpivot_alarms(stamped, keep=["startDateTime"]).select(*ALARM_RECORD_FIELDS)


def publish_stream(records: DataFrame, checkpoint: str, topic: str | None = None,
                   bootstrap_servers: str | None = None, path: str | None = None,
                   trigger_seconds: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Publish rows as unkeyed JSON to a broker topic, or as text lines under ``path`` offline."""
    cols = [c for c in records.columns]
    values = records if cols == ["value"] else records.select(F.to_json(F.struct(*cols)).alias("value"))
    if bootstrap_servers:
        w = (values.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
             .option("topic", topic))
    else:
        w = values.writeStream.format("text").option("path", path)
    w = w.option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def word_count_stream(words: DataFrame, base_path: str, checkpoint: str, trigger_seconds: int = 60,
                      available_now: bool = False) -> StreamingQuery:
    """Keep the running count of each word in a keyed table; replays of a message count once."""
    once = words.dropDuplicates(["partition_id", "msg_offset"]).filter(F.col("word").isNotNull())
    counts = once.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def run(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("commit_id", F.lit(batch_id + 1).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("commit_id").parquet(f"{base_path.rstrip('/')}/updates"))

    w = counts.writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def word_counts(spark, base_path: str) -> DataFrame:
    """Current counts of the word table: the latest update of each word."""
    upd = spark.read.parquet(f"{base_path.rstrip('/')}/updates")
    return latest_row(upd, ["word"], F.col("commit_id"), ["word", "cnt"])


__all__ = ["ods_pump_upsert_stream", "ods_pump_writer", "daily_state_stream", "daily_state_writer",
           "follow_feed", "raw_archive_stream", "effective_records_stream", "alarm_records_stream",
           "publish_stream", "word_count_stream", "word_counts", "frame_state_rows", "ODS_COLUMNS"]


# --- Detail, dimension and enriched layers as streams -------------------------------------

def envelope_stream(messages: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Typed envelope rows of a message stream with an event-time watermark (``'1 second'`` delayed)."""
    rows = envelope_rows(parse_envelopes(messages))
    return rows.withWatermark("event_time", delay)


def ods_pump_append_stream(messages: DataFrame, path: str, checkpoint: str, buckets: int = 6,
                           zone: str = DEFAULT_ZONE, trigger_seconds: int = 60,
                           available_now: bool = False, replay_horizon: str | None = None,
                           compact_path: str | None = None, compact_every: int = 5) -> StreamingQuery:
    """Append every envelope with data to the day-partitioned table, bucketed on (factory_num, start_window).

    Each micro-batch is written once under its own batch folder name, so a
    repeated batch overwrites its own files instead of appending twice, and a
    message replayed in a later batch is left out.  With ``compact_path``, the
    small files of days that have 5 or more are merged there every
    ``compact_every`` commits; ``compacted_table`` then reads the table.  Only
    earlier batches take part, since the present one may still be repeated.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        p = parse_envelopes(batch)
        rows = flatten_envelope_windowed(p.filter(F.col("is_object") & F.col("data").isNotNull()), zone)
        rows = rows.withColumn("batch", F.lit(batch_id))
        (sink_bucketed(rows, buckets, ["factory_num", "start_window"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "dt").parquet(path))
        if compact_path and (batch_id + 1) % compact_every == 0:
            compact_small_files(batch.sparkSession, path, compact_path, schema=rows.schema, among=F.col("batch") < batch_id)

    w = each_message_once(messages, replay_horizon).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def effective_topic_rows(records: DataFrame) -> DataFrame:
    """Parse published effective-reading JSON (column ``value``) back into typed records."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in EFFECTIVE_FIELDS])
    types = dict(FIELD_TYPES, tableName="string", host="string", port="int", ts="bigint")
    j = records.select(*[c for c in records.columns if c != "value"],
                       F.from_json("value", schema).alias("_r"))
    return j.select(*[c for c in j.columns if c != "_r"],
                    *[(F.col(f"_r.{n}") if types.get(n, "string") == "string"
                       else F.col(f"_r.{n}").try_cast(types[n])).alias(n) for n in EFFECTIVE_FIELDS])


DETAIL_KEY = ["dt", "hh", "factory_num", "ts"]


def pump_detail_writer(base_path: str) -> KeyedTableWriter:
    """Keyed effective-reading detail: key (dt, hh, factory_num, ts), last arrival wins."""
    cols = DETAIL_COLUMNS + ["dt", "hh"]
    return KeyedTableWriter(base_path, DETAIL_KEY, cols,
                            lambda ch: latest_row(ch, DETAIL_KEY, arrival_order(), cols + ARRIVAL),
                            ["dt", "hh"])


def pump_detail_stream(effective_topic: DataFrame, base_path: str, checkpoint: str,
                       zone: str = DEFAULT_ZONE, trigger_seconds: int = 60,
                       available_now: bool = False) -> StreamingQuery:
    """Store effective readings read from their topic in the keyed detail table."""

    def transform(batch: DataFrame) -> DataFrame:
        rec = effective_topic_rows(batch)
        det = project_effective_detail(rec, zone, keep=ARRIVAL)
        return det.filter(F.col("factory_num").isNotNull() & F.col("ts").isNotNull())

    return keyed_upsert_stream(effective_topic, transform, pump_detail_writer(base_path), checkpoint,
                               trigger_seconds, available_now)


ALARM_KEY = ["dt", "hh", "factory_num", "alarm_type", "ts"]


def alarm_flags_writer(base_path: str) -> KeyedTableWriter:
    """Keyed alarm flags: key (dt, hh, factory_num, alarm_type, ts), last arrival wins."""
    cols = ["factory_num", "inject_mode", "alarm_type", *FLAG_COLUMNS, "dept_name", "room_no",
            "bed_no", "ts", "dt", "hh"]
    return KeyedTableWriter(base_path, ALARM_KEY, cols,
                            lambda ch: latest_row(ch, ALARM_KEY, arrival_order(), cols + ARRIVAL),
                            ["dt", "hh"])


def alarm_flags_stream(alarm_topic: DataFrame, base_path: str, checkpoint: str,
                       zone: str = DEFAULT_ZONE, trigger_seconds: int = 60,
                       available_now: bool = False) -> StreamingQuery:
    """Store alarm words read from their topic as 32 flags in the keyed alarm table."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ALARM_RECORD_FIELDS])

    def transform(batch: DataFrame) -> DataFrame:
        j = batch.select(*ARRIVAL, F.from_json("value", schema).alias("_r")).select(*ARRIVAL, "_r.*")
        j = (j.withColumn("alarmType", F.col("alarmType").try_cast("int"))
              .withColumn("alarmTs", F.col("alarmTs").try_cast("bigint")))
        return decode_alarm_bits(j, zone, keep=ARRIVAL)

    return keyed_upsert_stream(alarm_topic, transform, alarm_flags_writer(base_path), checkpoint,
                               trigger_seconds, available_now)


def orders_writer(base_path: str) -> KeyedTableWriter:
    """Keyed orders: key (dt, inpati_id, ts), greatest order number wins; partitioned by dt.

    A row entered by hand carries its number in ``entry`` and replaces every row of its key that was
    stored before, whatever its order number.
    """
    key = ["dt", "inpati_id", "ts"]
    order = F.struct(F.coalesce("entry", F.lit(0)).alias("_e"), F.col("advice_num").alias("_a"), F.struct(*ORDER_COLUMNS).alias("_r"))

    def fold(rows: DataFrame) -> DataFrame:
        if "entry" not in rows.columns:
            rows = rows.withColumn("entry", F.lit(None).cast("bigint"))
        return latest_row(rows, key, order, [*ORDER_COLUMNS, "entry"])

    return KeyedTableWriter(base_path, key, ORDER_COLUMNS, fold, ["dt"])


def orders_stream(orders: DataFrame, base_path: str, checkpoint: str, trigger_seconds: int = 60,
                  available_now: bool = False) -> StreamingQuery:
    """Load inpatient orders into the keyed orders table; the bed dimension is its fold by bed."""
    return keyed_upsert_stream(orders, lambda b: b.select(*ORDER_COLUMNS), orders_writer(base_path),
                               checkpoint, trigger_seconds, available_now)


def current_dimension(spark, orders_base: str, dim_base: str | None = None) -> DataFrame:
    """The bed dimension as it stands now: the stored one, or without ``dim_base`` a fold of all stored orders."""
    if dim_base:
        return dimension_writer(dim_base).state(spark)
    return patient_dimension(orders_writer(orders_base).state(spark))


def pump_with_patient_writer(base_path: str) -> KeyedTableWriter:
    """Enriched pump readings keyed like the detail table; a later write of a key replaces it."""
    cols = ["location_id", *DETAIL_COLUMNS, "dt", "hh", "proc_time", *PATIENT_COLUMNS]
    return KeyedTableWriter(base_path, DETAIL_KEY, cols,
                            lambda ch: latest_row(ch, DETAIL_KEY, F.col("commit_id"), cols + ["commit_id"]),
                            ["dt", "hh"])


def pump_with_patient_stream(detail_rows: DataFrame, orders_base: str, base_path: str,
                             checkpoint: str, trigger_seconds: int = 60, available_now: bool = False,
                             dim_base: str | None = None) -> StreamingQuery:
    """Enrich each micro-batch of detail rows with the bed dimension as it stands when the batch runs.

    With ``dim_base``, that is the stored dimension of ``orders_and_dimension_stream``, one row per bed;
    otherwise every batch folds all stored orders.  The dimension is read again inside every batch, so new orders are seen by
    later batches while rows already written are not revised.
    """
    writer = pump_with_patient_writer(base_path)
    cols = writer.columns

    def transform(batch: DataFrame) -> DataFrame:
        dim = current_dimension(batch.sparkSession, orders_base, dim_base)
        joined = lookup_join(located_facts(batch), dim)
        return joined.select(*[c for c in cols if c != "proc_time"],
                             processing_time().alias("proc_time")).select(*cols)

    return keyed_upsert_stream(detail_rows, transform, writer, checkpoint, trigger_seconds,
                               available_now)


def vitals_writer(base_path: str) -> KeyedTableWriter:
    """Partial-update vitals table keyed (dt, equ_id, ts) with its change feed; deletes ignored."""

    def fold(ch: DataFrame) -> DataFrame:
        if "row_kind" in ch.columns:
            ch = merge_ignore_delete(ch, True)
        return merge_partial_update_carry(ch, VITALS_KEY, arrival_order(), VITALS_COLUMNS)

    return KeyedTableWriter(base_path, VITALS_KEY, VITALS_COLUMNS, fold, ["dt"], feed="commit")


def vitals_stream(fragments: DataFrame, base_path: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                  interval_seconds: int = 120, available_now: bool = False) -> StreamingQuery:
    """Assemble monitor fragments per commit; the feed surfaces once per ``interval_seconds``."""
    return keyed_upsert_stream(fragments, lambda b: vitals_rows(b, zone), vitals_writer(base_path),
                               checkpoint, interval_seconds, available_now)


def vitals_with_patient_writer(base_path: str) -> KeyedTableWriter:
    """Enriched vitals keyed (dt, equ_id, ts); each revision replaces the last, a delete removes it."""
    cols = ["location_id", *VITALS_COLUMNS, "proc_time", *PATIENT_COLUMNS]
    order = F.struct(F.col("commit_id"), F.col("_feed_commit"))
    return KeyedTableWriter(
        base_path, VITALS_KEY, cols,
        lambda ch: merge_latest_by_arrival(ch, VITALS_KEY, order, cols + ["commit_id", "_feed_commit"],
                                           kind_col="row_kind"), ["dt"])


def vitals_with_patient_stream(spark, vitals_feed_path: str, orders_base: str, base_path: str,
                               checkpoint: str, available_now: bool = False,
                               dim_base: str | None = None) -> StreamingQuery:
    """Enrich each +I and +U revision of the vitals feed; a revision replaces the last one written.

    A revision that finds no patient (its bed changed, or the bed is empty)
    retracts the row written for an earlier revision, as the retraction of
    the old revision would in a changelog join.
    """
    writer = vitals_with_patient_writer(base_path)
    cols = writer.columns
    feed = spark.readStream.schema(spark.read.parquet(vitals_feed_path).schema).parquet(vitals_feed_path)

    def transform(batch: DataFrame) -> DataFrame:
        dim = current_dimension(batch.sparkSession, orders_base, dim_base).withColumn("_hit", F.lit(True))
        revs = batch.filter(F.col("row_kind").isin("+I", "+U"))
        latest = latest_row(revs, VITALS_KEY, F.col("commit_id"), VITALS_COLUMNS + ["commit_id"])
        joined = with_fact_location(latest).join(dim, "location_id", "left")
        hit = F.coalesce(F.col("_hit"), F.lit(False))
        return joined.select(
            *[c for c in cols if c != "proc_time"], processing_time().alias("proc_time"),
            F.when(hit, "+U").otherwise("-D").alias("row_kind"),
            F.col("commit_id").alias("_feed_commit")).select(*cols, "row_kind", "_feed_commit")

    return keyed_upsert_stream(feed, transform, writer, checkpoint, None, available_now)


def series_export_stream(messages: DataFrame, url: str, checkpoint: str, properties: dict,
                         table: str = "pump_points", exclude=("tableName",), batch_size: int = 3,
                         trigger_seconds: float = 0.2, available_now: bool = False,
                         tags_base: str | None = None) -> StreamingQuery:
    """Export effective readings as series points over JDBC, in small batches, at least once.

    With ``tags_base``, each series' tags are kept in a keyed table the first
    time the series appears; later points do not change them.
    """
    rec = normalize_effective(filter_effective(parse_envelopes(messages)), keep=ARRIVAL)
    points = rec.filter(F.col("factoryNum").isNotNull() & F.col("ts").isNotNull())
    tags = series_tags_writer(tags_base) if tags_base else None

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if tags is not None:
                tags.commit(batch.select("tableName", *SERIES_TAGS, *ARRIVAL), batch_id + 1)
            sink_jdbc(batch.select(*EFFECTIVE_FIELDS[:18]), url, table, exclude=exclude,
                      batch_size=batch_size, properties=properties)
        finally:
            batch.unpersist()

    w = points.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


# --- Append tables, quarantine, change events, dimension and series tags ------------------

def flat_frames_append_stream(frames: DataFrame, path: str, checkpoint: str, buckets: int = 1,
                              delay: str = "1 second", zone: str = DEFAULT_ZONE,
                              trigger_seconds: int = 60, available_now: bool = False) -> StreamingQuery:
    """Append every flat frame once to the day-partitioned table, bucketed on the pump number.

    The stream declares a watermark ``delay`` behind the greatest frame time;
    nothing is dropped for being late, since the append has no window.
    """
    once = each_message_once(frames)
    rows = once.select(*payload_from_frame(), F.col("ts"), local_day("ts", zone).alias("dt"),
                         F.timestamp_millis("ts").alias("event_time")).withWatermark("event_time", delay)

    def run(batch: DataFrame, batch_id: int) -> None:
        (sink_bucketed(batch.drop("event_time").withColumn("batch", F.lit(batch_id)), buckets,
                       ["factory_num"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "dt").parquet(path))

    w = rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def quarantine_stream(messages: DataFrame, path: str, checkpoint: str, trigger_seconds: int = 60,
                      available_now: bool = False) -> StreamingQuery:
    """Write messages the landing jobs cannot use, with their first reason, partitioned by reason."""
    p = parse_envelopes(each_message_once(messages)).withColumn("reason", quarantine_reason())
    rejected = p.filter(F.col("reason").isNotNull()).select("partition_id", "msg_offset", "broker_ts",
                                                           "reason", "value")

    def run(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).repartition("reason")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "reason").parquet(path))

    w = rejected.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def quarantine_counts(spark, path: str) -> DataFrame:
    """Rejected messages per reason in a quarantine table (replays once)."""
    q = spark.read.parquet(path).select("partition_id", "msg_offset", "reason").distinct()
    return q.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def external_log_stream(frames: DataFrame, checkpoint: str, topic: str | None = None,
                        bootstrap_servers: str | None = None, path: str | None = None,
                        zone: str = DEFAULT_ZONE, trigger_seconds: int = 60,
                        available_now: bool = False) -> StreamingQuery:
    """Publish a change event (op c, empty before, row as after) for every frame written, at least once."""
    rows = frame_state_rows(frames, zone)
    events = change_events(rows, STATE_COLUMNS, ["partition_id", "msg_offset"])
    return publish_stream(events, checkpoint, topic, bootstrap_servers, path, trigger_seconds,
                          available_now)


def dimension_writer(base_path: str, correcting: bool = False) -> KeyedTableWriter:
    """Bed dimension keyed by location_id: the order with the greatest (ts, advice_num) wins.

    A ``correcting`` writer replaces the stored row of a bed by the written one, or removes it (``-D``).
    """
    cols = ["location_id", *PATIENT_COLUMNS]
    order = F.struct(F.col("ts"), F.col("advice_num"), F.struct(*PATIENT_COLUMNS))

    def fold(rows: DataFrame) -> DataFrame:
        if correcting:
            return merge_latest_by_arrival(rows, ["location_id"], F.col("commit_id").isNotNull(), cols + ["ts"], "row_kind")
        return latest_row(rows, ["location_id"], order, cols + ["ts"])

    return KeyedTableWriter(base_path, ["location_id"], cols, fold)


def enter_orders(spark, rows: list[dict], orders_base: str, dim_base: str) -> None:
    """Upsert literal order rows, in the given sequence, into the stored orders and bring their beds up to date.

    Each row names its columns; others are null.  It replaces the stored or entered row of the same (dt,
    inpati_id, ts).  The beds of new and replaced rows get the patient that the orders now give them.
    Entries count as commits -1, -2, ..., apart from those of a stream on the same table.
    """
    orders, dimension = orders_writer(orders_base), dimension_writer(dim_base, correcting=True)
    entered = orders.changes(spark).agg(F.min("commit_id")).first()[0] or 0
    commit_id = min(entered, 0) - 1
    schema = ", ".join(f"{c} {'bigint' if c == 'ts' else 'string'}" for c in ORDER_COLUMNS) + ", entry bigint"
    new = insert_values(spark, [(*(r.get(c) for c in ORDER_COLUMNS), (-commit_id << 32) + i) for i, r in enumerate(rows)], schema)
    days = sorted({r["dt"] for r in rows})
    replaced = orders.state(spark).filter(F.col("dt").isin(days)).join(new.select("dt", "inpati_id", "ts").distinct(), ["dt", "inpati_id", "ts"], "left_semi")
    beds = [r[0] for r in with_order_location(replaced.unionByName(new.drop("entry"))).select("location_id").distinct().collect()]
    orders.commit(new, commit_id)
    located = with_order_location(orders.state(spark)).filter(F.col("location_id").isin(beds))
    now = latest_row(located, ["location_id"], F.struct("ts", "advice_num", F.struct(*PATIENT_COLUMNS)), ["location_id", *PATIENT_COLUMNS, "ts"])
    touched = spark.createDataFrame([(b,) for b in beds], "location_id bigint")
    kind = F.when(F.col("ts").isNull(), "-D").otherwise("+U")
    dimension.commit(touched.join(now, "location_id", "left").withColumn("row_kind", kind), commit_id)


def orders_and_dimension_stream(orders: DataFrame, orders_base: str, dim_base: str,
                                checkpoint: str, trigger_seconds: int = 60,
                                available_now: bool = False) -> StreamingQuery:
    """Load orders into the keyed orders table and upsert the bed dimension in the same commit."""
    o_writer, d_writer = orders_writer(orders_base), dimension_writer(dim_base)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ORDER_COLUMNS)
        o_writer.commit(rows, batch_id + 1)
        d_writer.commit(with_order_location(rows).select("location_id", *PATIENT_COLUMNS, "ts"),
                        batch_id + 1)

    w = orders.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


SERIES_TAGS = ["host", "port", "factoryNum", "equType", "equNum"]


def series_tags_writer(base_path: str) -> KeyedTableWriter:
    """Series tags keyed by series name; the point that created the series (first arrival) wins."""
    cols = ["tableName", *SERIES_TAGS]
    first = F.struct(*[(-F.unix_micros("broker_ts")).alias("_t"), (-F.col("partition_id")).alias("_p"),
                       (-F.col("msg_offset")).alias("_o")])
    return KeyedTableWriter(base_path, ["tableName"], cols,
                            lambda ch: latest_row(ch, ["tableName"], first, cols + ARRIVAL))


def read_until_watermark_stream(frames: DataFrame, bound_ms: int, path: str, checkpoint: str,
                                delay_ms: int = 1000, zone: str = DEFAULT_ZONE) -> StreamingQuery:
    """Read flat frames commit by commit, and stop once the watermark passes ``bound_ms``.

    The watermark after a commit is the greatest frame time seen so far minus
    ``delay_ms``.  Commits up to the last one whose watermark is within the
    bound are read, keeping their frames with ``ts <= bound_ms``.  The first
    commit beyond it ends the query, and later ones are never opened.  The call
    returns when the query has ended, there or with the available input.
    The greatest time seen is stored with each commit, so a restarted query
    continues from it.
    """
    passed = threading.Event()
    marks = f"{path.rstrip('/')}/_watermarks"
    rows = frames.select(*payload_from_frame(), F.col("ts"), local_day("ts", zone).alias("dt"))

    def seen_max(spark, batch_id: int):
        try:
            return (spark.read.parquet(marks).filter(F.col("batch") < batch_id)
                    .agg(F.max("max_ts")).first()[0])
        except AnalysisException:
            return None

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = seen_max(spark, batch_id)
        if before is not None and before - delay_ms > bound_ms:
            passed.set()
            return
        known = [v for v in (before, batch.agg(F.max("ts")).first()[0]) if v is not None]
        upto = max(known) if known else None
        (spark.range(1).select(F.lit(batch_id).alias("batch"), F.lit(upto).cast("bigint").alias("max_ts"))
         .write.mode("append").parquet(marks))
        if upto is not None and upto - delay_ms > bound_ms:
            passed.set()
            return
        (batch.filter(F.col("ts") <= F.lit(bound_ms)).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{path.rstrip('/')}/rows"))

    query = (rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    while query.isActive and not passed.wait(0.2):
        pass
    if passed.is_set():
        query.stop()
    query.awaitTermination()
    return query
