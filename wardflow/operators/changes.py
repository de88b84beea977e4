"""Change feeds of a keyed table.

All feeds are derived from the rows written to the table, each tagged with
the commit (or other group) that wrote it.  Work is split in two shuffles:
first one fold per ``(key, group)`` (aggregated map-side, so hot keys are
combined before they move), then a window per key over its groups only,
which is bounded by the number of commits that touched the key.

Row kinds: ``+I`` new key, ``-U``/``+U`` old and new row of a changed key,
``-D`` a key that disappeared.  An unchanged row emits nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.scan import previous_row

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def _tag(kind: str, row: str) -> Column:
    return F.struct(F.lit(kind).alias("row_kind"), F.col(row).alias("row"))


def explode_changes(df: DataFrame, before: str, after: str, lead: list[str],
                    columns: list[str]) -> DataFrame:
    """Turn a pair of row structs into tagged change rows: ``lead``, ``row_kind``, ``columns``."""
    b, a = F.col(before), F.col(after)
    changes = (F.when(b.isNull() & a.isNotNull(), F.array(_tag("+I", after)))
               .when(b.isNotNull() & a.isNull(), F.array(_tag("-D", before)))
               .when(b.isNotNull() & ~b.eqNullSafe(a), F.array(_tag("-U", before), _tag("+U", after))))
    out = df.select(*lead, F.explode(changes).alias("_c"))
    return out.select(*lead, F.col("_c.row_kind").alias("row_kind"),
                      *[F.col(f"_c.row.{c}").alias(c) for c in columns])


def changes_between(before: DataFrame, after: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Tagged change rows that lead from one state to another; both have one row per key, keys may be null."""
    row, none = F.struct(*columns), F.lit(None).cast(after.select(F.struct(*columns)).schema[0].dataType)
    old = before.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)], row.alias("_b"), none.alias("_a"))
    new = after.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)], none.alias("_b"), row.alias("_a"))
    pairs = old.unionByName(new).groupBy(*[f"_k{i}" for i in range(len(key))]).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("_b", "_a")])
    return explode_changes(pairs, "_b", "_a", [], columns)


def fold_per_group(rows: DataFrame, key: list[str], columns: list[str], order: Column,
                   group_col: str, fold: str = "latest") -> DataFrame:
    """State of each key after each group that touched it (``_after``) and before it (``_before``)."""
    w = Window.partitionBy(*key).orderBy(group_col).rowsBetween(*_RUNNING)
    if fold == "latest":
        per = rows.groupBy(*key, group_col).agg(
            F.max_by(F.struct(*columns), order).alias("_r"), F.max(order).alias("_o"))
        run = per.select(*key, group_col, F.max_by("_r", "_o").over(w).alias("_after"))
    elif fold == "partial":
        aggs = []
        for c in columns:
            if c in key:
                continue
            o = F.when(F.col(c).isNotNull(), order)
            aggs += [F.max_by(F.col(c), o).alias(f"_v_{c}"), F.max(o).alias(f"_o_{c}")]
        per = rows.groupBy(*key, group_col).agg(*aggs)
        after = F.struct(*[F.col(c) if c in key else
                           F.max_by(f"_v_{c}", f"_o_{c}").over(w).alias(c) for c in columns])
        run = per.select(*key, group_col, after.alias("_after"))
    else:
        raise ValueError(f"unknown fold {fold!r}")
    return run.withColumn("_before", F.lag("_after").over(
        Window.partitionBy(*key).orderBy(group_col)))


def changes_per_group(rows: DataFrame, key: Iterable[str], columns: list[str], order: Column,
                      group_col: str = "commit_id", fold: str = "latest") -> DataFrame:
    """Net change per group (a commit, a compaction round, an interval) and touched key.

    ``fold`` is ``'latest'`` (whole row with the greatest ``order``) or
    ``'partial'`` (each column its latest non-null value).  Output: the group
    column, ``row_kind`` and ``columns``.
    """
    run = fold_per_group(rows, list(key), columns, order, group_col, fold)
    return explode_changes(run, "_before", "_after", [group_col], columns)


def changes_input(rows: DataFrame, lead: list[str], columns: list[str],
                  kind_col: str | None = None) -> DataFrame:
    """Forward every written row with its own kind (``+I`` when the rows carry none)."""
    kind = F.col(kind_col) if kind_col else F.lit("+I")
    return rows.select(*lead, kind.alias("row_kind"), *columns)


def changes_snapshot_diff(rows: DataFrame, key: Iterable[str], columns: list[str], order: Column,
                          commit_a: int, commit_b: int, commit_col: str = "commit_id") -> DataFrame:
    """Net change between the states at two commits, in one aggregation pass.

    The state at ``c`` folds rows of commits up to ``c``; both states come from
    the same grouped scan, so no join is needed.
    """
    c = F.col(commit_col)
    row = F.struct(*columns)
    folded = rows.groupBy(*list(key)).agg(
        F.max_by(row, F.when(c <= F.lit(commit_a), order)).alias("_a"),
        F.max_by(row, F.when(c <= F.lit(commit_b), order)).alias("_b"))
    return explode_changes(folded, "_a", "_b", [], columns)


def changes_per_record(rows: DataFrame, key: Iterable[str], order: list[str], slot: Column,
                       columns: list[str], lead: list[str]) -> DataFrame:
    """Every write in ``order`` gives ``+I`` (first of its key) or ``-U`` previous and ``+U`` this row.

    Written rows are compared with nothing: an older or identical write still
    gives a pair, as a reader of the external change log sees it.
    """
    with_prev = previous_row(rows, key, order, slot, columns, name="_prev")
    d = with_prev.select(*lead, F.struct(*columns).alias("_cur"), "_prev")
    ch = F.when(F.col("_prev").isNull(), F.array(_tag("+I", "_cur"))).otherwise(
        F.array(_tag("-U", "_prev"), _tag("+U", "_cur")))
    out = d.select(*lead, F.explode(ch).alias("_c"))
    return out.select(*lead, F.col("_c.row_kind").alias("row_kind"),
                      *[F.col(f"_c.row.{c}").alias(c) for c in columns])


def change_event(columns: list[str], lead: list[str]) -> list[Column]:
    """Columns of an external-log event: ``op`` c, an empty ``before`` and the row as JSON ``after``."""
    return [*[F.col(c) for c in lead], F.lit("c").alias("op"),
            F.lit(None).cast("string").alias("before"),
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("after")]
