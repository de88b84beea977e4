"""Live board of pumps by department and state, kept up to date from the daily pump state's change feed.

The board stores how many pumps of each group last reported at each time. A replaced row is taken back
from its old group and time, so the greatest time of a group stays right when the pump that reported it
moves on. Rows whose pumps are all gone are dropped at the next commit that touches their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.merge import merge_aggregate_carry
from wardflow.streaming.jobs import daily_state_writer
from wardflow.streaming.keyed import KeyedTableWriter

GROUP = ["dt", "dept_name", "state"]
_KEY = [*GROUP, "ts"]
_TYPES = {"pumps": "bigint"}


def board_writer(base_path: str) -> KeyedTableWriter:
    """Pumps per group and time of their last frame; ``pumps`` of written rows is added up."""
    def fold(rows: DataFrame) -> DataFrame:
        touched = "commit_id is not null and _last is null" if "_last" in rows.columns else "true"
        present = rows.withColumn("_touched", F.expr(touched).cast("int"))
        merged = merge_aggregate_carry(present, _KEY, F.lit(0), [*_KEY, "pumps", "_touched"],
                                       {"pumps": "sum", "_touched": "max"}, _TYPES)
        # A commit that is repeated needs the rows it emptied, so they go with a later one.
        return merged.filter("pumps <> 0 or _touched = 1")

    return KeyedTableWriter(base_path, _KEY, [*_KEY, "pumps"], fold, ["dt"])


def pump_board_stream(spark, daily: KeyedTableWriter, base_path: str, checkpoint: str,
                      trigger_seconds: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Follow the stored feed of the daily pump state and bring the board below ``base_path`` up to date.

    Feeds per commit and per compaction say which rows were replaced. An input feed, or the change table
    of a table without a feed, does not; its rows are first folded into a state of the board's own, whose
    net changes then update the board.
    """
    board = board_writer(f"{base_path}/board")
    own = None if daily.feed_kind in ("commit", "compaction") else daily_state_writer(f"{base_path}/state")

    def run(batch: DataFrame, batch_id: int) -> None:
        if own is not None:
            own.commit(batch.drop("commit_id", "row_kind"), batch_id + 1)
            batch = own.feed_of_commit(spark, batch_id + 1)
        step = F.when(F.col("row_kind").isin("+I", "+U"), 1).otherwise(-1).cast("bigint")
        board.commit(batch.select(*_KEY, step.alias("pumps")), batch_id + 1)

    w = daily.follow(spark).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_seconds:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    return w.start()


def pump_board(spark, base_path: str) -> DataFrame:
    """The board as it stands: ``dt, dept_name, state, pumps, last_ts``; groups without pumps have no row."""
    rows = board_writer(f"{base_path}/board").state(spark).filter("pumps > 0")
    return rows.groupBy(*GROUP).agg(F.sum("pumps").alias("pumps"), F.max("ts").alias("last_ts"))
