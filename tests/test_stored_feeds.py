"""Stored keyed tables: pruned commits, the four kinds of change feed, aggregates and the board kept from a feed."""

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from compare import diff
from wardflow.operators.merge import latest_row
from wardflow.plans import keyed
from wardflow.plans.common import daily_state, frame_rows, state_rows
from wardflow.streaming.board import board_writer, pump_board, pump_board_stream
from wardflow.streaming.jobs import (daily_aggregate_stream, daily_aggregate_writer, daily_state_stream,
                                     daily_state_writer)
from wardflow.streaming.keyed import KeyedTableWriter


def _stage(spark, tables, folder, pieces=4):
    """The frame table as files of consecutive broker minutes, and the stream that reads one file per commit."""
    frames = spark.read.parquet(f"{tables}/pump_frames.parquet").withColumn("_c", F.floor(F.unix_seconds("broker_ts") / 60))
    cuts = frames.select(F.percentile_approx("_c", [i / pieces for i in range(1, pieces)])).first()[0]
    for low, high in zip([-1, *cuts], [*cuts, 2**60]):
        (frames.filter((F.col("_c") > low) & (F.col("_c") <= high)).drop("_c").coalesce(1)
         .write.mode("append").parquet(folder))
    schema = spark.read.parquet(f"{tables}/pump_frames.parquet").schema
    return lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_commit_reads_only_the_days_it_touches(spark, scratch):
    writer = KeyedTableWriter(f"{scratch}/t", ["k"], ["k", "dt"],
                              lambda ch: latest_row(ch, ["k"], F.col("commit_id"), ["k", "dt", "commit_id"]), ["dt"], feed="commit")
    rows = lambda days, k=0: spark.createDataFrame([(k + d, f"2026-03-{d:02d}") for d in days], "k int, dt string")
    writer.commit(rows(range(1, 21)), 1)
    for path in glob.glob(f"{scratch}/t/state/dt=*/*.parquet"):
        if "2026-03-07" not in path:
            with open(path, "wb") as file:  # a reader of any other day fails from now on
                file.write(b"spoiled for this test")
    writer.commit(rows([7], 100), 2)
    day = spark.read.schema("k int, _present boolean, dt string").parquet(f"{scratch}/t/state").filter("dt = '2026-03-07'")
    assert sorted(r.k for r in day.collect()) == [7, 107]
    assert [tuple(r) for r in writer.feed_of_commit(spark, 2).select("row_kind", "k").collect()] == [("+I", 107)]


def _board(spark, tables):
    state = daily_state(state_rows(spark, tables))
    return state.groupBy("dt", "dept_name", "state").agg(F.count("*").alias("pumps"), F.max("ts").alias("last_ts"))


@pytest.mark.parametrize("feed", ["none", "input", "commit", "compaction"])
def test_board_from_every_kind_of_feed(spark, odd, scratch, feed):
    source = _stage(spark, odd, f"{scratch}/frames")
    daily = daily_state_writer(f"{scratch}/daily", feed, compact_every=2)
    daily_state_stream(source(), f"{scratch}/daily", f"{scratch}/ck", available_now=True, writer=daily).awaitTermination()
    assert not diff(daily.state(spark).collect(), keyed.daily_pump_state(spark, odd).collect())
    for _ in range(2):  # the second run finds nothing new
        pump_board_stream(spark, daily, f"{scratch}/board", f"{scratch}/ck-board", available_now=True).awaitTermination()
    want = _board(spark, odd).collect()
    assert not diff(pump_board(spark, f"{scratch}/board").collect(), want)
    # A commit that was interrupted after its state was written is repeated without being marked.
    board = board_writer(f"{scratch}/board/board")
    last = board.changes(spark).agg(F.max("commit_id")).first()[0]
    rows = board.changes(spark).filter(F.col("commit_id") == last).drop("commit_id")
    rows = spark.createDataFrame(rows.collect(), rows.schema).withColumn("commit_id", F.lit(last).cast("bigint"))
    board._apply(spark, rows, last)
    assert not diff(pump_board(spark, f"{scratch}/board").collect(), want)


def test_feed_by_interval_does_not_depend_on_batches(spark, odd, scratch):
    source = _stage(spark, odd, f"{scratch}/frames", 3)
    writer = daily_state_writer(f"{scratch}/daily", "commit", commit_seconds=60)
    daily_state_stream(source(), f"{scratch}/daily", f"{scratch}/ck", available_now=True, writer=writer).awaitTermination()
    want = keyed.changes_per_commit(spark, odd)
    assert not diff(writer.feed(spark).select(*want.columns).collect(), want.collect())


def test_stored_aggregates_equal_the_batch_merge(spark, odd, scratch):
    source = _stage(spark, odd, f"{scratch}/frames", 3)
    run = lambda: daily_aggregate_stream(source(), f"{scratch}/t", f"{scratch}/ck", available_now=True).awaitTermination()
    run()
    (spark.read.parquet(f"{odd}/pump_frames.parquet").filter("msg_offset % 3 = 0").coalesce(1)  # replays, after a restart
     .write.mode("append").parquet(f"{scratch}/frames"))
    run()
    writer, want = daily_aggregate_writer(f"{scratch}/t"), keyed.daily_pump_aggregate_merge(spark, odd).collect()
    assert not diff(writer.state(spark).collect(), want)
    last = writer.changes(spark).filter("factory_num is not null").agg(F.max("commit_id")).first()[0]
    rows = writer.changes(spark).filter(F.col("commit_id") == last).drop("commit_id")
    rows = spark.createDataFrame(rows.collect(), rows.schema).withColumn("commit_id", F.lit(last).cast("bigint"))
    writer._apply(spark, rows, last)
    assert not diff(writer.state(spark).collect(), want)
    assert frame_rows(spark, odd).count()
