"""Keyed-table semantics over the daily pump state.

Pump frames are written to a table keyed by (dt, factory_num): per key the
frame with the greatest device time wins, ties to the later arrival.  Each
frame belongs to the 60-second commit of its broker time.  The functions here
fold, diff and replay that history: change feeds of every producer kind,
states at a commit or time, compaction baselines, and load statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.time import DEFAULT_ZONE
from wardflow.operators.changes import (change_event, changes_input, changes_per_group,
                                        changes_per_record, changes_snapshot_diff)
from wardflow.operators.history import (commit_numbers, compaction_groups, ordered_by_partition,
                                        rows_until_watermark, state_at_commit,
                                        state_at_last_compaction, state_at_time,
                                        watermark_per_commit)
from wardflow.operators.merge import merge_aggregate, merge_ignore_delete
from wardflow.operators.monitor import VITALS_COLUMNS, VITALS_KEY, vitals_rows
from wardflow.operators.pump import STATE_COLUMNS
from wardflow.operators.scan import arrival_slot
from wardflow.plans.common import (ARRIVAL, DAILY_KEY, META, daily_state, frame_rows, state_order,
                                   state_rows, table)
from wardflow.sources.topics import arrival_order


def daily_pump_state(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each pump's last frame of each local day, by the frame's own time (late frames lose)."""
    return daily_state(state_rows(spark, tables_dir, zone=zone))


def pumps_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pumps of each local day by department and state of their last frame, and the latest time of each group."""
    return daily_pump_state(spark, tables_dir).groupBy("dt", "dept_name", "state").agg(
        F.count(F.lit(1)).alias("pumps"), F.max("ts").alias("last_ts"))


def _commit_at(rows: DataFrame, fraction: float) -> int:
    """The commit id at a fraction of the way through the commits holding rows (a small lookup)."""
    nums = commit_numbers(rows)
    pick = F.greatest(F.lit(1), F.floor(F.col("commits") * F.lit(fraction)))
    row = nums.filter(F.col("commit_no") == pick).select("commit_id").first()
    return int(row[0]) if row else 0


def snapshot_diff_feed(spark: SparkSession, tables_dir: str, commit_a: int | None = None,
                            commit_b: int | None = None) -> DataFrame:
    """Net change of the daily state between commits ``a`` < ``b`` (defaults: middle and last)."""
    rows = state_rows(spark, tables_dir)
    a = commit_a if commit_a is not None else _commit_at(rows, 0.5)
    b = commit_b if commit_b is not None else _commit_at(rows, 1.0)
    return changes_snapshot_diff(rows, DAILY_KEY, STATE_COLUMNS, state_order(), a, b)


def input_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written frame forwarded as ``+I`` with its commit, unmerged."""
    rows = state_rows(spark, tables_dir, distinct=True)
    return changes_input(rows, META + ["commit_id"], STATE_COLUMNS)


def changes_per_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per commit and touched key (the lookup producer)."""
    return changes_per_group(state_rows(spark, tables_dir), DAILY_KEY, STATE_COLUMNS,
                             state_order(), "commit_id", "latest")


def changes_per_compaction(spark: SparkSession, tables_dir: str, every_n: int = 5) -> DataFrame:
    """Net changes emitted only at full compactions, one per complete group of ``every_n`` commits."""
    rows = state_rows(spark, tables_dir)
    groups = compaction_groups(rows, every_n)
    grouped = rows.join(groups, "commit_id").drop("commit_id").withColumnRenamed(
        "group_commit", "commit_id")
    return changes_per_group(grouped, DAILY_KEY, STATE_COLUMNS, state_order(), "commit_id", "latest")


def vitals_changes_per_interval(spark: SparkSession, tables_dir: str, interval_seconds: int = 120,
                                zone: str = DEFAULT_ZONE) -> DataFrame:
    """Changelog of the assembled vitals table surfaced once per interval of broker time."""
    frags = table(spark, tables_dir, "monitor_fragments")
    rows = vitals_rows(frags, zone).withColumn(
        "interval_start", F.timestamp_seconds(
            F.floor(F.unix_seconds("broker_ts") / F.lit(interval_seconds)) * F.lit(interval_seconds)))
    return changes_per_group(rows, VITALS_KEY, VITALS_COLUMNS, arrival_order(), "interval_start",
                             "partial")


def record_feed(spark: SparkSession, tables_dir: str, slot_ms: int = 60_000) -> DataFrame:
    """Every write gives a change: ``+I`` first, then ``-U`` previous and ``+U`` this frame."""
    rows = state_rows(spark, tables_dir, distinct=True)
    return changes_per_record(rows, DAILY_KEY, ARRIVAL, arrival_slot(slot_ms), STATE_COLUMNS,
                              META)


def state_ignoring_deletes(spark: SparkSession, tables_dir: str, ignore_delete: bool = True,
                          delete_every: int = 10) -> DataFrame:
    """Daily state with delete rows discarded before the merge (frames with offset % n = 0 are deletes)."""
    rows = state_rows(spark, tables_dir).withColumn(
        "row_kind", F.when(F.col("msg_offset") % delete_every == 0, "-D").otherwise("+I"))
    return daily_state(merge_ignore_delete(rows, ignore_delete))


def daily_pump_aggregate_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pump and day: greatest speed, summed infused volume, latest non-null for other columns."""
    rows = state_rows(spark, tables_dir, distinct=True)
    return merge_aggregate(rows, DAILY_KEY, state_order(), STATE_COLUMNS,
                           {"speed": "max", "already_inject_value": "sum"})


def read_latest_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily state at its latest commit."""
    return daily_pump_state(spark, tables_dir)


def read_compacted_full(spark: SparkSession, tables_dir: str, every_n: int = 5) -> DataFrame:
    """The daily state as of its last full compaction (every ``every_n`` commits)."""
    rows = state_rows(spark, tables_dir)
    return state_at_last_compaction(rows, DAILY_KEY, STATE_COLUMNS, state_order(), every_n)


def read_latest_changes(spark: SparkSession, tables_dir: str, start_commit: int | None = None) -> DataFrame:
    """Changes of commits after ``start_commit`` (default: the middle commit)."""
    rows = state_rows(spark, tables_dir)
    s = start_commit if start_commit is not None else _commit_at(rows, 0.5)
    feed = changes_per_group(rows, DAILY_KEY, STATE_COLUMNS, state_order(), "commit_id", "latest")
    return feed.filter(F.col("commit_id") > F.lit(s))


def read_at_commit(spark: SparkSession, tables_dir: str, commit: int | None = None) -> DataFrame:
    """The daily state as it stood at a commit (default: the middle commit)."""
    rows = state_rows(spark, tables_dir)
    c = commit if commit is not None else _commit_at(rows, 0.5)
    return state_at_commit(rows, DAILY_KEY, STATE_COLUMNS, state_order(), c)


def read_at_time(spark: SparkSession, tables_dir: str, at_ms: int | None = None) -> DataFrame:
    """The daily state as it stood at a wall-clock commit time (default: end of the middle commit)."""
    rows = state_rows(spark, tables_dir)
    t = at_ms if at_ms is not None else (_commit_at(rows, 0.5) + 1) * 60_000
    return state_at_time(rows, DAILY_KEY, STATE_COLUMNS, state_order(), t)


def read_until_watermark(spark: SparkSession, tables_dir: str, bound_ms: int | None = None) -> DataFrame:
    """Frames read before the watermark passes ``bound_ms`` (default: the watermark after the middle commit)."""
    rows = frame_rows(spark, tables_dir, distinct=True)
    if bound_ms is None:
        middle = _commit_at(rows, 0.5)
        marks = watermark_per_commit(rows, "ts", 1000)
        found = marks.filter(F.col("commit_id") == F.lit(middle)).select("watermark").first()
        bound_ms = int(found[0]) if found and found[0] is not None else 0
    return rows_until_watermark(rows, bound_ms).select(*STATE_COLUMNS)


def read_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest daily state with each row's change kind (``+I``) as a column."""
    return daily_pump_state(spark, tables_dir).select(F.lit("+I").alias("row_kind"), *STATE_COLUMNS)


def commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load history of the flat frame table: per commit its rows, running total and watermark."""
    rows = frame_rows(spark, tables_dir, distinct=True)
    stats = watermark_per_commit(rows, "ts", 1000)
    return stats.select("commit_id",
                        F.timestamp_seconds((F.col("commit_id") + 1) * 60).alias("commit_time"),
                        F.col("rows").cast("bigint").alias("rows"),
                        F.col("total_rows").cast("bigint").alias("total_rows"), "watermark")


def read_partition_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat frames in day-partition order (nulls last), then arrival order, numbered from 1."""
    rows = frame_rows(spark, tables_dir, distinct=True)
    ordered = ordered_by_partition(rows, "dt", ARRIVAL, "pos")
    return ordered.select("pos", *STATE_COLUMNS)


def external_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A change event (op c, empty before, row as JSON after) for every frame written."""
    rows = state_rows(spark, tables_dir, distinct=True)
    return rows.select(*change_event(STATE_COLUMNS, META))


__all__ = ["daily_pump_state", "pumps_by_state", "snapshot_diff_feed", "input_feed", "changes_per_commit",
           "changes_per_compaction", "vitals_changes_per_interval", "record_feed",
           "state_ignoring_deletes", "daily_pump_aggregate_merge",
           "read_latest_full", "read_compacted_full", "read_latest_changes", "read_at_commit",
           "read_at_time", "read_until_watermark", "read_audit_log",
           "commit_stats", "read_partition_ordered", "external_log_events"]
