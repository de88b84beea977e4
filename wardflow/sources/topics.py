"""Topic landings: reading message tables and streams, arrival order, replays.

A landing holds one row per message read from a topic, with the topic's
``partition_id``, ``msg_offset`` and log-append time ``broker_ts``.  The same
message can be landed twice (a replay: identical row, same partition and
offset).  Across partitions the source defines no order, so
``(broker_ts, partition_id, msg_offset)`` is the one total arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRIVAL_COLUMNS = ("broker_ts", "partition_id", "msg_offset")
MESSAGE_KEY = ("partition_id", "msg_offset")

LANDING_META = T.StructType([
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("broker_ts", T.TimestampType(), False),
])

RAW_TOPIC_SCHEMA = T.StructType(LANDING_META.fields + [
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def arrival_order(prefix: str = "") -> Column:
    """Struct ordering messages by arrival: broker time, then partition, then offset."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL_COLUMNS])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet",
               min_partitions: int | None = None) -> DataFrame:
    """Scan a stored table (a topic landing, a dimension or a layer's output).

    A table that yields fewer input splits than ``min_partitions`` (default:
    the session's default parallelism) is spread round-robin, so that parsing
    does not run in a handful of tasks.  Large tables have far more splits
    than cores and are read as they are.
    """
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    df = spark.read.format(fmt).load(path)
    try:
        want = min_partitions or spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except NotImplementedError:
        # Sessions without direct access to the cluster (Spark Connect) read the table as it is.
        return df
    return df.repartition(want) if splits < want else df


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    A replay repeats partition, offset and every other column of the landed
    row, so removing whole-row duplicates removes replays.  This is a hash
    aggregate with map-side combining; it must be applied to rows that still
    carry ``partition_id`` and ``msg_offset``.
    """
    return df.distinct()


def read_topic_stream(spark: SparkSession, path: str, schema: T.StructType = RAW_TOPIC_SCHEMA,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a landing folder as a stream of message rows (the offline stand-in for a broker)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
               starting_offsets: str = "earliest", discovery_interval_ms: int = 10_000,
               streaming: bool = True) -> DataFrame:
    """Read a broker topic as landing rows: partition, offset, log time, key and value text.

    Needs the Kafka connector on the classpath.  ``starting_offsets`` is
    ``'earliest'`` or ``'latest'``.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .option("kafka.metadata.max.age.ms", str(discovery_interval_ms))
           .load())
    return raw.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def source_json_topic(messages: DataFrame, schema: T.StructType, value_col: str = "value",
                      event_time_col: str | None = None, watermark_delay: str | None = None) -> DataFrame:
    """Typed rows of a JSON topic with an optional event time and watermark.

    Every field of ``schema`` is read from the message text; numbers quoted as
    strings are read as text first and converted, so either spelling works.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) if isinstance(
        f.dataType, (T.NumericType,)) else f for f in schema.fields])
    parsed = messages.select(*[c for c in messages.columns if c != value_col],
                             F.from_json(F.col(value_col), text_schema).alias("_j"))
    out = parsed.select(*[c for c in parsed.columns if c != "_j"],
                        *[F.col("_j")[f.name].try_cast(f.dataType).alias(f.name) if isinstance(
                            f.dataType, T.NumericType) else F.col("_j")[f.name].alias(f.name)
                          for f in schema.fields])
    if event_time_col:
        out = out.withColumn("event_time", F.timestamp_millis(F.col(event_time_col)))
        if watermark_delay is not None:
            out = out.withWatermark("event_time", watermark_delay)
    return out


def each_message_once(messages: DataFrame, replay_horizon: str | None = None) -> DataFrame:
    """A message stream without replays: rows sharing partition and offset pass only the first time.

    The offsets seen are kept as streaming state, also across restarts.  With
    ``replay_horizon`` (such as ``'7 days'``) they are forgotten once the topic's
    append time has moved on by that much, and older rows are taken for replays
    and dropped; give it only where no file or partition lags that far behind.
    """
    key = ["partition_id", "msg_offset"]
    if replay_horizon is None:
        return messages.dropDuplicates(key)
    return messages.withWatermark("broker_ts", replay_horizon).dropDuplicates([*key, "broker_ts"])


def insert_values(spark: SparkSession, rows: list, schema) -> DataFrame:
    """Literal rows as a DataFrame, ready to be written through an upsert sink."""
    return spark.createDataFrame(rows, schema)
