"""Run stamping: the start of each device's current run of messages.

A run starts at a device's first message, or when a message's time exceeds
the previous *arrival's* time by more than the gap (exactly the gap
continues).  A late message therefore compares with whatever arrived just
before it.  This is not a session window: arrivals 0, 50000, 10000, 80000
are two runs here.

The batch form is one ordered scan per device, split into arrival buckets so
that a device sending a third of all messages is spread over many tasks: the
scan inside each ``(device, bucket)`` is a window, and each bucket's entry
state comes from a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.scan import arrival_slot, row_buckets
from wardflow.sources.topics import ARRIVAL_COLUMNS

DEFAULT_GAP_MS = 60_000


def stamp_runs(rows: DataFrame, key: str = "factory_num", ts: str = "ts",
               gap_ms: int = DEFAULT_GAP_MS, slot_ms: int = 60_000,
               order: tuple[str, ...] = ARRIVAL_COLUMNS, name: str = "run_start") -> DataFrame:
    """Add ``name``: the time of the first message of each row's run.

    ``rows`` hold non-null ``key`` and ``ts`` plus the arrival columns.
    """
    order = list(order)
    arr = F.struct(*[F.col(c) for c in order])
    d = row_buckets(rows, [key], arrival_slot(slot_ms, order[0]), name="_b")
    w = Window.partitionBy(key, "_b").orderBy(*order)
    d = d.withColumn("_lp", F.lag(ts).over(w))
    d = d.withColumn("_inner", F.col("_lp").isNotNull() & ((F.col(ts) - F.col("_lp")) > gap_ms))
    d = d.withColumn("_fill", F.last(F.when(F.col("_inner"), F.col(ts)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = d.groupBy(key, "_b").agg(
        F.min_by(ts, arr).alias("_first"), F.max_by(ts, arr).alias("_last"),
        F.max_by(ts, F.when(F.col("_inner"), arr)).alias("_last_inner"))
    wb = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    summary = summary.withColumn(
        "_first_start", prev_last.isNull() | ((F.col("_first") - prev_last) > gap_ms))
    summary = summary.withColumn(
        "_out", F.coalesce(F.col("_last_inner"), F.when(F.col("_first_start"), F.col("_first"))))
    summary = summary.withColumn("_carry", F.last("_out", ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)))
    entry = summary.select(key, "_b", F.when(F.col("_first_start"), F.col("_first"))
                           .otherwise(F.col("_carry")).alias("_entry"))
    out = d.join(entry, [key, "_b"], "left")
    return out.select(*rows.columns, F.coalesce(F.col("_fill"), F.col("_entry")).alias(name))
