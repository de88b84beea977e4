"""Streaming writes into keyed tables, with a change feed of the chosen kind.

Each micro-batch is one commit (``commit_id = batch_id + 1``).  A commit

1. stores the batch's rows in the change table (replacing any earlier attempt
   of the same commit), which keeps the full history for reads of past
   versions and rebuilt feeds;
2. folds the *stored state of the partitions it touches* together with the
   batch's rows (the state keeps each row's ordering values, so the fold
   continues where the last one stopped).  Partitions are pruned by the first
   partition column, so a commit reads no other days, however many there are;
3. writes its changes to the feed, then the new state of the touched
   partitions (dynamic partition overwrite), then a marker for the commit.

A commit whose marker exists is skipped, so a replayed micro-batch changes
nothing.  Progress is kept by Structured Streaming in the query's checkpoint.

Kinds of change feed:

* ``none``: no feed; readers use the change table.
* ``input``: every written row as it came, with its ordering columns.
* ``commit``: the net change of every key, per commit.
* ``compaction``: the net change since the last full compaction, every
  ``compact_every`` commits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from wardflow.operators.changes import changes_between, explode_changes, fold_per_group
from wardflow.operators.scan import materialize
from wardflow.sinks.keyed import read_changes, write_commit


# Partition column of a table without partitions of its own, and the column that marks a
# placeholder row: it keeps a partition whose last row was retracted, so that the overwrite
# of touched partitions replaces the old rows.
_WHOLE, _PRESENT = "_whole", "_present"

FEEDS = ("none", "input", "commit", "compaction")


def _as_text(df: DataFrame, parts: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) if c in parts else F.col(c) for c in df.columns])


class KeyedTableWriter:
    """Commit micro-batches into a keyed table stored as a change table and a folded state.

    ``fold`` maps rows (stored state rows and new change rows, with a
    ``commit_id`` column) to one state row per key.  Its output must keep the
    columns its ordering needs (arrival columns, ``commit_id`` or per-column
    orders), so that folding the stored state with new rows continues the
    fold exactly.

    ``feed`` is the kind of change feed.  With ``interval`` (a column of the
    written rows, such as the minute of arrival) and ``order``, a ``commit``
    feed has one net change per key and interval, so that a batch which
    catches up on several intervals yields the same feed as one batch for
    each; the state then has to be the row with the greatest ``order``.
    """

    def __init__(self, base_path: str, key: Iterable[str], columns: list[str],
                 fold: Callable[[DataFrame], DataFrame], partition_by: Iterable[str] = (),
                 feed: str = "none", compact_every: int = 5,
                 interval: Column | None = None, order: Column | None = None):
        if feed not in FEEDS:
            raise ValueError(f"unknown feed {feed!r}, expected one of {', '.join(FEEDS)}")
        self.base = base_path.rstrip("/")
        self.key = list(key)
        self.columns = list(columns)
        self.fold = fold
        self.parts = list(partition_by) or [_WHOLE]
        self.feed_kind = feed
        self.compact_every = compact_every
        self.interval, self.order = interval, order

    @property
    def changes_path(self) -> str:
        return f"{self.base}/changes"

    @property
    def state_path(self) -> str:
        return f"{self.base}/state"

    @property
    def feed_path(self) -> str:
        return f"{self.base}/feed"

    @property
    def marks_path(self) -> str:
        return f"{self.base}/commits"

    @property
    def compacted_path(self) -> str:
        return f"{self.base}/compacted"

    def _read(self, spark, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Stored rows with their placeholders; with ``schema``, no file is opened to find it out."""
        try:
            reader = spark.read if schema is None else spark.read.schema(schema)
            return _as_text(reader.parquet(path), self.parts)
        except AnalysisException:
            return None

    def _stored_state(self, spark) -> DataFrame | None:
        state = self._read(spark, self.state_path)
        return None if state is None else state.filter(_PRESENT).drop(_PRESENT)

    def _pruned(self, rows: DataFrame, touched: DataFrame) -> DataFrame:
        """``rows`` of the partitions in ``touched``; files of other first partition values are not read."""
        if self.parts != [_WHOLE]:
            first = self.parts[0]
            values = [r[0] for r in touched.select(first).distinct().collect()]
            keep = F.col(first).isin([v for v in values if v is not None])
            rows = rows.filter(keep | F.col(first).isNull() if None in values else keep)
        return self._match_partitions(rows, touched, "left_semi")

    @staticmethod
    def _holds_data(spark, path: str) -> bool:
        """Whether a commit's own folder has been written; other commits' folders are not listed."""
        try:
            return bool(spark.read.parquet(path).columns)
        except AnalysisException:
            return False

    def commit(self, rows: DataFrame, commit_id: int) -> None:
        """Store ``rows`` as commit ``commit_id`` and bring the state and feed up to date."""
        spark = rows.sparkSession
        mark = f"{self.marks_path}/{commit_id}"
        if self._holds_data(spark, mark):
            return
        # The batch is read three times below; it can be recomputed from the source's
        # offsets if an executor is lost, so caching it is enough.
        rows = rows.withColumn("commit_id", F.lit(commit_id).cast("bigint"))
        if self.parts == [_WHOLE]:
            rows = rows.withColumn(_WHOLE, F.lit("all"))
        rows = rows.persist()
        try:
            self._apply(spark, rows, commit_id)
        finally:
            rows.unpersist()
        (spark.range(1).select(F.lit(commit_id).cast("bigint").alias("commit_id"))
         .write.mode("overwrite").parquet(mark))

    def _apply(self, spark, rows: DataFrame, commit_id: int) -> None:
        write_commit(rows.drop("commit_id"), self.changes_path, commit_id, self.parts)
        if not rows.isEmpty():
            self._fold_in(spark, _as_text(rows, self.parts), commit_id)
        if self.feed_kind == "compaction" and commit_id % self.compact_every == 0:
            self._compact(spark, commit_id)

    def _fold_in(self, spark, new_rows: DataFrame, commit_id: int) -> None:
        touched = new_rows.select(*self.parts).distinct()
        folded = self._with_parts(self.fold(new_rows))
        old = self._read(spark, self.state_path, folded.withColumn(_PRESENT, F.lit(True)).schema)
        if old is not None:
            old = self._pruned(old.filter(_PRESENT).drop(_PRESENT), touched)
        merged = new_rows if old is None else old.unionByName(new_rows, allowMissingColumns=True)
        state = materialize(self._with_parts(self.fold(merged)))
        # A retry after the state was written must not recompute the feed from the new
        # state; a feed already written for this commit is kept.  The fold itself is
        # idempotent: folding the same rows into the state again changes nothing.
        if self.feed_kind == "input":
            kind = F.col("row_kind") if "row_kind" in new_rows.columns else F.lit("+I")
            self._write_feed(spark, new_rows.withColumn("row_kind", kind), commit_id)
        elif self.feed_kind == "commit":
            self._write_feed(spark, self._net_changes(old, new_rows, state, commit_id), commit_id)
        kept = state.select(*self.parts).distinct()
        emptied = self._match_partitions(touched, kept, "left_anti")
        out = state.withColumn(_PRESENT, F.lit(True)).unionByName(
            emptied.withColumn(_PRESENT, F.lit(False)), allowMissingColumns=True)
        self._replace_partitions(out, self.state_path)

    def _with_parts(self, state: DataFrame) -> DataFrame:
        return state.withColumn(_WHOLE, F.lit("all")) if self.parts == [_WHOLE] else state

    def _replace_partitions(self, rows: DataFrame, path: str) -> None:
        (rows.hint("rebalance", *self.parts).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.parts).parquet(path))

    def _net_changes(self, old: DataFrame | None, new_rows: DataFrame, state: DataFrame,
                     commit_id: int) -> DataFrame:
        if self.interval is None:
            before = state.limit(0) if old is None else old
            return changes_between(before, state, self.key, self.columns).withColumn(
                "commit_id", F.lit(commit_id).cast("bigint"))
        # The stored state stands before every interval of this batch.
        rows = new_rows.withColumn("_interval", self.interval)
        if old is not None:
            rows = old.withColumn("_interval", F.lit(None).cast("bigint")).unionByName(rows, allowMissingColumns=True)
        run = fold_per_group(rows, self.key, self.columns, self.order, "_interval").filter(F.col("_interval").isNotNull())
        return explode_changes(run, "_before", "_after", ["_interval"], self.columns).withColumnRenamed("_interval", "commit_id")

    def _write_feed(self, spark, changes: DataFrame, commit_id: int) -> None:
        path = f"{self.feed_path}/write={commit_id}"
        if not self._holds_data(spark, path):
            changes.hint("rebalance").write.mode("overwrite").parquet(path)

    def _compact(self, spark, commit_id: int) -> None:
        """Emit what changed since the last full compaction, then take the present state as the new baseline."""
        recent = self.changes(spark).filter(F.col("commit_id") > commit_id - self.compact_every)
        touched = recent.select(*self.parts).distinct()
        state = self._read(spark, self.state_path)
        if state is None:
            return
        now, before = self._pruned(state, touched), self._read(spark, self.compacted_path, state.schema)
        before = state.limit(0) if before is None else self._pruned(before, touched)
        changes = changes_between(before.filter(_PRESENT), now.filter(_PRESENT), self.key, self.columns)
        self._write_feed(spark, changes.withColumn("commit_id", F.lit(commit_id).cast("bigint")), commit_id)
        self._replace_partitions(now, self.compacted_path)

    def _match_partitions(self, rows: DataFrame, partitions: DataFrame, how: str) -> DataFrame:
        """``rows`` whose partition is (``left_semi``) or is not (``left_anti``) among ``partitions``."""
        # New names keep the sides apart where both stem from the same rows.
        other = partitions.select(*[F.col(p).alias(f"_p_{p}") for p in self.parts])
        return rows.join(other, reduce(and_, (F.col(p).eqNullSafe(F.col(f"_p_{p}")) for p in self.parts)), how)

    def has_state(self, spark) -> bool:
        """Whether any commit has stored rows yet."""
        return self._stored_state(spark) is not None

    def state(self, spark) -> DataFrame:
        """The current rows of the table."""
        return self._stored_state(spark).select(*self.columns)

    def changes(self, spark) -> DataFrame:
        return _as_text(read_changes(spark, self.changes_path), self.parts)

    def feed(self, spark) -> DataFrame:
        """All changes of the stored feed, each with the ``commit_id`` it belongs to."""
        return spark.read.parquet(self.feed_path).drop("write")

    def feed_of_commit(self, spark, commit_id: int) -> DataFrame:
        """The changes that one commit wrote to the feed."""
        return spark.read.parquet(f"{self.feed_path}/write={commit_id}")

    def follow(self, spark) -> DataFrame:
        """The stored feed as a stream; without a feed, the rows of the change table as they were written."""
        if self.feed_kind == "none":
            schema = self.changes(spark).schema
            return spark.readStream.schema(schema).option("basePath", self.changes_path).parquet(self.changes_path)
        return spark.readStream.schema(self.feed(spark).schema).parquet(self.feed_path).drop("write")


def keyed_upsert_stream(source: DataFrame, transform: Callable[[DataFrame], DataFrame],
                        writer: KeyedTableWriter, checkpoint: str,
                        trigger_seconds: int | None = 60, available_now: bool = False,
                        query_name: str | None = None) -> StreamingQuery:
    """Run ``transform`` on each micro-batch of ``source`` and commit the result into ``writer``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        writer.commit(transform(batch), batch_id + 1)

    w = source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_seconds:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()
