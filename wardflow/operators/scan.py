"""Ordered scans per key that stay balanced when one key holds much of the data.

Running values in arrival order (the previous row, a fill-forward, a running
count) are window functions.  A plain ``Window.partitionBy(key)`` would put a
hot device into a single task.  These helpers split each key's rows into
ordered buckets, compute the window inside each ``(key, bucket)``, and add a
carry-in from the earlier buckets of the same key that is computed from one
summary row per bucket.  The result equals the unsplit window.

Callers give a fine slot (a monotone function of the order, such as the minute
of arrival).  Rows are counted per slot, and neighbouring slots form a bucket
of about ``BUCKET_ROWS`` rows, so a busy key gets more buckets, not larger ones.

Key columns must not be null; filter or route null keys before scanning.

The row scan and the per-bucket summary both read the input, so the input is
first materialised once (``DataFrame.checkpoint`` into the session's shared
checkpoint folder) whenever one is configured; otherwise it is recomputed.
Callers narrow the input to the columns they need before scanning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"

#: Rows of a key after which a new bucket begins; a bucket exceeds it by less than one slot.
BUCKET_ROWS = 200_000
#: Up to this many bucket borders, all keys together, are sent to every executor.
MOST_CUTS = 100_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there, if one is set."""
    try:
        has_dir = bool(df.sparkSession.sparkContext.getCheckpointDir())
    except NotImplementedError:
        # Sessions without direct access to the cluster (Spark Connect): recompute instead.
        return df
    return df.checkpoint(eager=True) if has_dir else df


def row_buckets(df: DataFrame, key: Iterable[str], slot: Column, rows: int | None = None,
                name: str = _B) -> DataFrame:
    """``df``, stored once, with the number of each row's bucket: whole slots of about ``rows`` rows.

    Rows whose slot is null have a null bucket, which comes first.  Only keys with more than one bucket
    need a look-up, and only of the slots at which their buckets begin, so the rows are not moved for it
    unless there are more than ``MOST_CUTS`` such slots.
    """
    key, rows = list(key), rows or BUCKET_ROWS
    d = materialize(df.withColumn("_slot", slot))
    earlier = Window.partitionBy(*key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.groupBy(*key, "_slot").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    buckets = sizes.select(*key, "_slot", F.floor(before / F.lit(rows)).alias(name))
    cuts = buckets.filter(F.col(name) > 0).groupBy(*key, name).agg(F.min("_slot").alias("_cut"))
    found = cuts.limit(MOST_CUTS + 1).collect()
    if len(found) > MOST_CUTS or found and not key:
        return d.join(buckets, key + ["_slot"], "left").select(*df.columns, name)
    number = F.lit(0)
    if found:
        cuts = df.sparkSession.createDataFrame(found, cuts.schema)
        d = d.join(F.broadcast(cuts.groupBy(*key).agg(F.collect_list("_cut").alias("_cuts"))), key, "left")
        number = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut <= F.col("_slot"))))
    return d.select(*df.columns, F.when(F.col("_slot").isNotNull(), number).cast("bigint").alias(name))


def _in_buckets(df: DataFrame, key: list[str], slot: Column) -> DataFrame:
    """``df`` with its buckets; those of an earlier scan of the same key and order are used again."""
    return df if _B in df.columns else row_buckets(df, key, slot)


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def previous_row(df: DataFrame, key: Iterable[str], order: list[str], slot: Column,
                 cols: list[str], name: str = "prev") -> DataFrame:
    """Add struct column ``name``: columns ``cols`` of the previous row of the same key in ``order``.

    The struct is null for the first row of a key.
    """
    key = list(key)
    d = _in_buckets(df, key, slot)
    w_local = Window.partitionBy(*key, _B).orderBy(*order)
    d = d.withColumn("_prev", F.lag(F.struct(*cols)).over(w_local))
    last = (d.groupBy(*key, _B)
            .agg(F.max_by(F.struct(*cols), _order_struct(order)).alias("_last")))
    carry = last.select(*key, _B, F.lag("_last").over(
        Window.partitionBy(*key).orderBy(_B)).alias("_carry"))
    out = d.join(carry, key + [_B], "left")
    return out.select(*df.columns, F.coalesce(F.col("_prev"), F.col("_carry")).alias(name))


def fill_forward(df: DataFrame, key: Iterable[str], order: list[str], slot: Column,
                 value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row of the key in ``order``."""
    key = list(key)
    d = _in_buckets(df, key, slot).withColumn("_v", value)
    w_local = (Window.partitionBy(*key, _B).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.last("_v", ignorenulls=True).over(w_local))
    last = (d.groupBy(*key, _B)
            .agg(F.max_by(F.col("_v"), F.when(F.col("_v").isNotNull(),
                                                _order_struct(order))).alias("_last")))
    carry = last.select(*key, _B, F.last("_last", ignorenulls=True).over(
        Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    ).alias("_carry"))
    out = d.join(carry, key + [_B], "left")
    return out.select(*df.columns, F.coalesce(F.col("_local"), F.col("_carry")).alias(name))


def running_position(df: DataFrame, key: Iterable[str], order: list[str], slot: Column,
                     name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in ``order``."""
    key = list(key)
    d = row_buckets(df, key, slot)
    d = d.withColumn("_n", F.row_number().over(Window.partitionBy(*key, _B).orderBy(*order)))
    counts = d.groupBy(*key, _B).agg(F.count(F.lit(1)).alias("_c"))
    before = counts.select(*key, _B, F.coalesce(F.sum("_c").over(
        Window.partitionBy(*key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    out = d.join(before, key + [_B], "left")
    return out.select(*df.columns, (F.col("_n") + F.col("_before")).cast("bigint").alias(name))


def time_slot(ts_col: Column, width_ms: int) -> Column:
    """Slot number of an epoch-millisecond column for slots ``width_ms`` wide."""
    return F.floor(ts_col / F.lit(width_ms)).cast("bigint")


def arrival_slot(width_ms: int = 60_000, col: str = "broker_ts") -> Column:
    """Slot of the arrival time: a monotone function of the arrival order."""
    return time_slot(F.unix_millis(F.col(col)), width_ms)
