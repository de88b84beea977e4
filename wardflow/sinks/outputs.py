"""Writers: JSON topics, the hourly raw archive, append and bucketed tables, JDBC, series.

Batch DataFrames are written with ``write``; streams reach these writers
through ``foreachBatch`` (see ``wardflow.streaming``), which hands each
micro-batch over as a batch DataFrame together with its batch id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.json import json_build
from wardflow.operators.scan import BUCKET_ROWS


def to_json_records(df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """One JSON text per row in column ``value`` (null fields omitted unless ``keep_nulls``)."""
    return df.select(json_build(*[F.col(c) for c in df.columns], keep_nulls=keep_nulls).alias("value"))


def sink_json_topic(df: DataFrame, topic: str | None = None, bootstrap_servers: str | None = None,
                    path: str | None = None, keep_nulls: bool = False) -> None:
    """Publish rows as unkeyed JSON: to a broker topic, or as text lines under ``path`` offline."""
    records = to_json_records(df, keep_nulls)
    if bootstrap_servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    elif path:
        records.write.mode("append").text(path)
    else:
        raise ValueError("give a broker and topic, or a path")


def sink_hourly_archive(lines: DataFrame, path: str, write_id: int, max_bytes: int) -> None:
    """Write ``line`` text unchanged below ``day=yyyyMMdd/hour=HH``, in files of ``max_bytes`` and less than one line more.

    ``lines`` carry ``partition_id, msg_offset, day, hour, line``. Files are cut by the running size of a topic
    partition's lines. Each has a folder of its own, named after the write, so repeating a write replaces its files.
    """
    group = ["day", "hour", "partition_id", "_block"]
    earlier = Window.partitionBy(*group).orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.octet_length("line") + 1).over(earlier), F.lit(0))
    rows = lines.withColumn("_block", F.floor(F.col("msg_offset") / F.lit(BUCKET_ROWS)))
    part = F.concat_ws("-", F.lit(write_id), "partition_id", "_block", F.floor(before / F.lit(max_bytes)))
    (rows.select("day", "hour", part.alias("part"), F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "hour", "part").text(path))


def sink_append_table(rows: DataFrame, path: str, partition_by: Iterable[str] = ("dt",),
                      buckets: int | None = None, bucket_key: Iterable[str] | None = None,
                      fmt: str = "parquet") -> None:
    """Append every row to a partitioned table, optionally keeping equal bucket keys together.

    With ``buckets``, rows are hash-partitioned on ``bucket_key`` into that many
    writers and sorted within each, so rows of one key land in the same file.
    """
    out = rows
    if buckets:
        keys = list(bucket_key or [])
        out = out.repartition(buckets, *keys).sortWithinPartitions(*keys)
    out.write.mode("append").partitionBy(*partition_by).format(fmt).save(path)


def sink_bucketed(rows: DataFrame, n: int, bucket_key: Iterable[str]) -> DataFrame:
    """Rows clustered into ``n`` writers by ``bucket_key`` and sorted by it within each."""
    keys = list(bucket_key)
    return rows.repartition(n, *keys).sortWithinPartitions(*keys)


def sink_jdbc(rows: DataFrame, url: str, table: str, exclude: Iterable[str] = (),
              batch_size: int = 3, properties: dict | None = None, retries: int = 3) -> None:
    """Insert rows into a JDBC table in batches, leaving out transient fields.

    Connection options (user, password, driver) come from ``properties``;
    nothing is built in.  A failed write is retried ``retries`` times.
    """
    out = rows.drop(*list(exclude))
    last = None
    for _ in range(max(1, retries)):
        try:
            (out.write.mode("append").option("batchsize", batch_size)
             .jdbc(url, table, properties=properties or {}))
            return
        except Exception as exc:  # retried as a whole; the insert is at least once
            last = exc
    raise last


def series_tags(points: DataFrame, series: str, tags: list[str], order: Column) -> DataFrame:
    """One row per series with its tags from the series' first point by ``order``."""
    first = points.groupBy(series).agg(F.min_by(F.struct(*tags), order).alias("_t"))
    return first.select(series, *[F.col(f"_t.{c}").alias(c) for c in tags])


def change_events(rows: DataFrame, columns: list[str], lead: list[str]) -> DataFrame:
    """External-log events for written rows: op ``c``, null ``before``, the row as JSON ``after``."""
    return rows.select(*lead, F.lit("c").alias("op"), F.lit(None).cast("string").alias("before"),
                       F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("after"))
