"""Keyed tables on plain Parquet: a change table plus a materialised state.

A keyed table is kept as two folders:

* ``changes``: every row ever written, with the commit that wrote it, stored
  partitioned by the table's partition columns and ``commit_id``.  Writing a
  commit overwrites exactly that commit's partitions, so repeating a commit
  (a retried micro-batch) changes nothing.
* ``state``: the fold of the change table, partitioned like the table.  After
  each commit only the partitions it touched are folded again and replaced
  (dynamic partition overwrite; see ``wardflow.streaming.keyed``).

Reads of past versions, change feeds and compaction baselines are queries
over the change table (see ``wardflow.operators.history`` and ``changes``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_commit(rows: DataFrame, changes_path: str, commit_id: int,
                 partition_by: Iterable[str]) -> None:
    """Store one commit's rows in the change table, replacing any earlier attempt of that commit."""
    parts = list(partition_by) + ["commit_id"]
    # Rows of a partition are kept together; adaptive execution splits large partitions.
    (rows.withColumn("commit_id", F.lit(commit_id).cast("bigint")).hint("rebalance", *parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(changes_path))


def read_changes(spark: SparkSession, changes_path: str) -> DataFrame:
    """All rows of the change table, with ``commit_id``."""
    return spark.read.option("basePath", changes_path).parquet(changes_path)


def read_state(spark: SparkSession, state_path: str, schema=None) -> DataFrame:
    """The materialised state of a keyed table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(state_path)
