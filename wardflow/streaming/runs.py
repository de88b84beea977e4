"""Run stamping on a stream: per-device state kept across micro-batches and restarts.

The state of a device is the time of its last arrival and the start of its
current run.  It never expires: a timeout would change the stamp of a late
message.  Within a micro-batch a device's rows are sorted by arrival before
they are scanned, since a shuffle does not keep order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardflow.operators.runs import DEFAULT_GAP_MS
from wardflow.sources.topics import each_message_once

STATE_SCHEMA = T.StructType([T.StructField("last_ts", T.LongType()),
                             T.StructField("run_start", T.LongType())])


def stamp_runs_stream(rows: DataFrame, key: str = "factory_num", ts: str = "ts",
                      order: tuple[str, ...] = ("broker_ts", "partition_id", "msg_offset"),
                      gap_ms: int = DEFAULT_GAP_MS, name: str = "run_start",
                      replay_horizon: str | None = None) -> DataFrame:
    """Add ``name`` to every row of a stream, keeping each device's run state between batches.

    A replayed message is left out, since it would look like a late arrival and start a false run.
    """
    out_schema = T.StructType(rows.schema.fields + [T.StructField(name, T.LongType())])
    cols = [f.name for f in out_schema.fields]
    order = list(order)

    def step(k, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        last_ts, start = state.get if state.exists else (None, None)
        stamps = []
        for t in pdf[ts].tolist():
            t = int(t)
            if last_ts is None or t - last_ts > gap_ms:
                start = t
            last_ts = t
            stamps.append(start)
        state.update((last_ts, start))
        pdf[name] = stamps
        yield pdf[cols]

    return each_message_once(rows, replay_horizon).groupBy(key).applyInPandasWithState(
        step, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
