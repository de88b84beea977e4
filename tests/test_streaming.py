"""Streaming jobs: stream equals batch across restarts; repeated commits change nothing."""

import os

from pyspark.sql import functions as F

from compare import diff
from tables import FRAME_SCHEMA, MESSAGE_SCHEMA, SAMPLE_DATA, at, envelope, frame
from wardflow.operators.merge import latest_row, merge_latest_by_arrival
from wardflow.plans import keyed, streams
from wardflow.sources.topics import RAW_TOPIC_SCHEMA, read_topic_stream
from wardflow.streaming.jobs import (alarm_records_stream, daily_state_stream, daily_state_writer,
                                     follow_feed, frame_state_rows, read_full_then_follow,
                                     word_count_stream, word_counts)
from wardflow.streaming.keyed import KeyedTableWriter
from wardflow.streaming.runs import stamp_runs_stream


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_run_state_survives_restart(spark, scratch):
    # Two pumps; the second batch continues runs begun in the first.
    msgs = []
    times = {"A": [0, 30000, 100000, 150000, 155000, 400000], "B": [0, 61000, 50000, 90000, 91000, 92000]}
    off = 0
    for i in range(6):
        for pump in ("A", "B"):
            off += 1
            msgs.append((0, off, at(off), pump, envelope(dict(SAMPLE_DATA, factoryNum=pump),
                                                             ts=times[pump][i])))
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _append(spark, msgs[:6], MESSAGE_SCHEMA, src)

    def run():
        stream = read_topic_stream(spark, src, RAW_TOPIC_SCHEMA)
        from wardflow.operators.envelope import parse_envelopes
        rows = parse_envelopes(stream).select(
            "partition_id", "msg_offset", "broker_ts", "ts",
            F.col("data").getItem("factoryNum").alias("factory_num"))
        q = (stamp_runs_stream(rows).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    _append(spark, msgs[:3], MESSAGE_SCHEMA, src)   # replays start no false run
    run()
    _append(spark, msgs[6:], MESSAGE_SCHEMA, src)
    run()
    got = spark.read.parquet(out).select("partition_id", "msg_offset", "run_start").collect()
    tables = f"{scratch}/tables"
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).write.parquet(f"{tables}/pump_messages.parquet")
    want = streams.pump_run_stamps(spark, tables).select("partition_id", "msg_offset", "run_start").collect()
    assert not diff(got, want), diff(got, want)
    assert {r.run_start for r in got} == {0, 100000, 400000, 61000}


def test_daily_state_stream_feed_and_consumers(spark, scratch):
    rows = []
    off = 0
    for c in range(4):
        for pump, base in (("P", 0), ("Q", 500)):
            off += 1
            rows.append(frame(off, c * 60 + off, 1772400000000 + base + (c % 3) * 1000,
                              factoryNum=pump, speed=float(c)))
    src, base, ck = f"{scratch}/frames", f"{scratch}/state", f"{scratch}/ck"
    for i in range(0, len(rows), 2):
        _append(spark, rows[i:i + 2], FRAME_SCHEMA, src)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    daily_state_stream(stream, base, ck, available_now=True).awaitTermination()
    writer = daily_state_writer(base)
    tables = f"{scratch}/tables"
    spark.createDataFrame(rows, FRAME_SCHEMA).write.parquet(f"{tables}/pump_frames.parquet")
    assert not diff(writer.state(spark).collect(), keyed.daily_pump_state(spark, tables).collect())
    # The feed applied in commit order rebuilds the state.
    feed = writer.feed(spark)
    assert feed.filter("row_kind = '+I'").count() == 2
    # Repeating the last commit changes neither state nor feed.
    before_state, before_feed = writer.state(spark).collect(), feed.collect()
    last = writer.changes(spark).agg(F.max("commit_id")).first()[0]
    again = writer.changes(spark).filter(F.col("commit_id") == last).drop("commit_id")
    writer.commit(again, int(last))
    assert not diff(writer.state(spark).collect(), before_state)
    assert not diff(writer.feed(spark).collect(), before_feed)
    # A commit interrupted after its state was written (no marker yet) is retried safely.
    # The retried rows are held in memory here, as a retry recomputes them from its source.
    again = spark.createDataFrame(again.collect(), again.schema)
    writer._apply(spark, again.withColumn("commit_id", F.lit(int(last)).cast("bigint")), int(last))
    writer.commit(again, int(last))
    assert not diff(writer.state(spark).collect(), before_state)
    assert not diff(writer.feed(spark).collect(), before_feed)
    # A named consumer reads the feed in two sessions and receives it exactly once.
    sink, cks = f"{scratch}/consumer-out", f"{scratch}/consumers"
    follow_feed(spark, writer.feed_path, cks, sink, consumer="c1").awaitTermination()
    follow_feed(spark, writer.feed_path, cks, sink, consumer="c1").awaitTermination()
    assert not diff(spark.read.parquet(sink).collect(), writer.feed(spark).collect())
    assert os.path.isdir(f"{cks}/c1")
    # A reader that starts from the state emits it as +I, then only later changes (none yet).
    full = f"{scratch}/full"
    read_full_then_follow(spark, writer, f"{scratch}/full-ck", full).awaitTermination()
    initial = spark.read.parquet(f"{full}/initial")
    assert not diff(initial.drop("commit_id", "row_kind").collect(), writer.state(spark).collect())
    assert {r.row_kind for r in initial.collect()} == {"+I"}
    # Following after a commit delivers exactly the later part of the feed.
    later = f"{scratch}/later"
    follow_feed(spark, writer.feed_path, f"{scratch}/later-ck", later, after_commit=2).awaitTermination()
    assert not diff(spark.read.parquet(later).collect(), writer.feed(spark).filter("commit_id > 2").collect())


def test_alarm_stream_matches_batch(spark, scratch):
    msgs = [(0, i, at(i), None, envelope(SAMPLE_DATA, ts=1685417984666 + i * 70000)) for i in range(3)]
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _append(spark, msgs, MESSAGE_SCHEMA, src)
    recs = alarm_records_stream(read_topic_stream(spark, src, RAW_TOPIC_SCHEMA))
    (recs.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
     .trigger(availableNow=True).start().awaitTermination())
    tables = f"{scratch}/tables"
    spark.createDataFrame(msgs, MESSAGE_SCHEMA).write.parquet(f"{tables}/pump_messages.parquet")
    want = streams.alarm_word_stream(spark, tables).collect()
    assert not diff(spark.read.parquet(out).collect(), want)
    assert len(want) == 12


def test_word_count_stream_restart(spark, scratch):
    words = [(0, i, at(i), w) for i, w in enumerate(["a", "b", "a", None, "é", "é", "a"])]
    words.append(words[0])   # a replay
    src, base, ck = f"{scratch}/src", f"{scratch}/words", f"{scratch}/ck"
    _append(spark, words[:4], "partition_id int, msg_offset bigint, broker_ts timestamp, word string", src)
    schema = spark.read.parquet(src).schema
    word_count_stream(spark.readStream.schema(schema).parquet(src), base, ck,
                      available_now=True).awaitTermination()
    _append(spark, words[4:], "partition_id int, msg_offset bigint, broker_ts timestamp, word string", src)
    word_count_stream(spark.readStream.schema(schema).parquet(src), base, ck,
                      available_now=True).awaitTermination()
    got = {r.word: r.cnt for r in word_counts(spark, base).collect()}
    assert got == {"a": 3, "b": 1, "é": 2}


def test_frame_state_rows_skip_missing_keys(spark):
    rows = [frame(1, 0, 1000, factoryNum="P"), frame(2, 1, None, factoryNum="P"), frame(3, 2, 5, factoryNum=None)]
    df = spark.createDataFrame(rows, FRAME_SCHEMA)
    assert frame_state_rows(df).count() == 1


def test_commits_over_many_partitions_and_keys(spark, scratch):
    hours = KeyedTableWriter(f"{scratch}/hours", ["k"], ["k", "hh", "v"],
                             lambda ch: latest_row(ch, ["k"], F.col("commit_id"), ["k", "hh", "v", "commit_id"]), ["hh"])
    beds = KeyedTableWriter(f"{scratch}/beds", ["k"], ["k", "v"],
                            lambda ch: latest_row(ch, ["k"], F.col("commit_id"), ["k", "v", "commit_id"]))
    for commit in (1, 2):
        rows = spark.range(400).select(F.col("id").alias("k"), F.col("id").cast("string").alias("hh"), F.lit(commit).alias("v"))
        hours.commit(rows, commit)
        beds.commit(spark.range(commit * 10, 5000).select(F.col("id").alias("k"), F.lit(commit).alias("v")), commit)
    assert hours.state(spark).groupBy("v").count().collect() == [(2, 400)]
    assert sorted(beds.state(spark).groupBy("v").count().collect()) == [(1, 10), (2, 4980)]


def test_retracting_the_last_row_of_a_partition_clears_it(spark, scratch):
    writer = KeyedTableWriter(
        f"{scratch}/t", ["k"], ["k", "dt"],
        lambda ch: merge_latest_by_arrival(ch, ["k"], F.col("commit_id"), ["k", "dt", "commit_id"], kind_col="row_kind"), ["dt"])
    frame = lambda *rows: spark.createDataFrame(rows, "k int, dt string, row_kind string")
    writer.commit(frame((1, "a", "+I"), (2, "b", "+I"), (3, None, "+I")), 1)
    writer.commit(frame((1, "a", "-D"), (3, None, "-D")), 2)
    assert writer.state(spark).collect() == [(2, "b")]
    writer.commit(frame((1, "a", "+I")), 3)
    assert sorted(writer.state(spark).collect()) == [(1, "a"), (2, "b")]
