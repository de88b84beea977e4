"""Per-key merges of a keyed change table.

A keyed table is kept as the rows written to it; its state is a fold per key.
Every fold here is a ``groupBy`` aggregate, so Spark combines rows map-side
before the single shuffle on the key and a hot key never reaches one task
whole.  ``order`` is a column (usually a struct) that orders the writes of a
key: a sequence column first when the table has one, then the arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETRACTIONS = ("-D", "-U")
UPSERTS = ("+I", "+U")


def _names(cols: Iterable[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_row(df: DataFrame, key: Iterable[str], order: Column,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Per key, the whole row with the greatest ``order``; output keeps ``columns`` in their order."""
    key = _names(key)
    columns = list(columns) if columns is not None else list(df.columns)
    values = [c for c in columns if c not in key]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_w"))
    return agg.select(*[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in columns])


def merge_latest_by_sequence(changes: DataFrame, key: Iterable[str], seq: str, arrival: Column,
                             columns: Iterable[str] | None = None,
                             kind_col: str | None = None) -> DataFrame:
    """Keep per key the row with the greatest sequence value; ties go to the later arrival.

    With ``kind_col``, a key whose winning row is a retraction (``-D`` or
    ``-U``) is dropped.
    """
    order = F.struct(F.col(seq).alias("_seq"), arrival.alias("_arr"))
    return _latest_with_kind(changes, key, order, columns, kind_col)


def merge_latest_by_arrival(changes: DataFrame, key: Iterable[str], arrival: Column,
                            columns: Iterable[str] | None = None,
                            kind_col: str | None = None) -> DataFrame:
    """Keep per key the last-arriving row (last write wins)."""
    return _latest_with_kind(changes, key, arrival, columns, kind_col)


def _latest_with_kind(changes, key, order, columns, kind_col):
    columns = list(columns) if columns is not None else [c for c in changes.columns if c != kind_col]
    if kind_col is None:
        return latest_row(changes, key, order, columns)
    merged = latest_row(changes, key, order, columns + [kind_col])
    kind = F.coalesce(F.col(kind_col), F.lit("+I"))
    return merged.filter(~kind.isin(*RETRACTIONS)).select(*columns)


def merge_partial_update(changes: DataFrame, key: Iterable[str], order: Column,
                         columns: Iterable[str]) -> DataFrame:
    """Each column takes its latest non-null value by ``order``; a null never erases."""
    key = _names(key)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
            for c in columns if c not in key]
    return changes.groupBy(*key).agg(*aggs).select(*[c for c in columns])


def merge_partial_update_carry(rows: DataFrame, key: Iterable[str], order: Column,
                               columns: Iterable[str]) -> DataFrame:
    """Partial update whose result keeps, per column, the order of the write that set it.

    The order of column ``c`` is kept in ``_o_<c>``.  Rows that already carry
    ``_o_<c>`` (a stored state) are folded with new rows by those orders, so
    folding a state with later writes equals folding all writes at once.
    """
    key = _names(key)
    aggs = []
    for c in columns:
        if c in key:
            continue
        own = F.col(f"_o_{c}") if f"_o_{c}" in rows.columns else F.lit(None)
        o = F.when(F.col(c).isNotNull(), F.coalesce(own, order))
        aggs += [F.max_by(F.col(c), o).alias(c), F.max(o).alias(f"_o_{c}")]
    return rows.groupBy(*key).agg(*aggs)


def merge_ignore_delete(changes: DataFrame, ignore_delete: bool = True,
                        kind_col: str = "row_kind") -> DataFrame:
    """Discard delete and retract rows before a merge; without the option a delete is an error."""
    kind = F.col(kind_col)
    if ignore_delete:
        return changes.filter(kind.isin(*UPSERTS) | kind.isNull())
    # The check is a filter, which every later fold has to evaluate.
    met = F.raise_error(F.concat(F.lit("delete row met while deletes are not ignored: "), kind))
    return changes.filter(F.when(kind.isin(*RETRACTIONS), met.cast("boolean")).otherwise(True))


# Per-column fold functions of an aggregating merge.
_AGGS = {
    "max": F.max, "min": F.min, "sum": F.sum, "count": F.count,
}


def merge_aggregate(changes: DataFrame, key: Iterable[str], order: Column, columns: Iterable[str],
                    functions: Mapping[str, str]) -> DataFrame:
    """Fold each column with its own function; others take their latest non-null value.

    ``functions`` maps a column to ``max``, ``min``, ``sum`` or ``count``.  Sums
    are cast back to the column's type, so a FLOAT column stays FLOAT.
    """
    key = _names(key)
    types = dict(changes.dtypes)
    aggs = []
    for c in columns:
        if c in key:
            continue
        fn = functions.get(c)
        if fn is None:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c))
        else:
            aggs.append(_AGGS[fn](F.col(c)).cast(types[c]).alias(c))
    return changes.groupBy(*key).agg(*aggs).select(*columns)


def _plus(a: Column, b: Column) -> Column:
    """Sum in which a null counts as nothing, unless both are null."""
    return F.coalesce(a + b, a, b)


def merge_aggregate_carry(rows: DataFrame, key: Iterable[str], order: Column, columns: Iterable[str],
                          functions: Mapping[str, str], types: Mapping[str, str]) -> DataFrame:
    """Aggregating merge whose result can be folded with the rows of later commits, and of the same one again.

    New rows carry ``commit_id``.  For every summed or counted column ``c`` the result keeps the total
    before the last commit that touched the key (``_b_<c>``) and that commit's own share (``_s_<c>``), so
    a repeated commit replaces its share instead of adding it twice.  ``_last`` is that commit; rows that
    have it are a stored state, at most one for each key.  ``types`` gives each column's type.
    """
    key, stored = _names(key), "_last" in rows.columns
    last = F.col("_last") if stored else F.lit(None).cast("bigint")
    is_new = last.isNull()
    aggs = [F.max(last).alias("_old"), F.max(F.when(is_new, F.col("commit_id"))).alias("_new")]
    out: list[Column] = [F.coalesce("_new", "_old").alias("_last")]
    again, untouched = F.col("_old") == F.col("_new"), F.col("_new").isNull()
    for c in columns:
        fn = functions.get(c)
        if c in key:
            out.append(F.col(c))
        elif fn in ("sum", "count"):
            before, share = ((F.col(f"_b_{c}"), F.col(f"_s_{c}")) if stored else
                             [F.lit(None).cast("bigint" if fn == "count" else _sum_type(types[c]))] * 2)
            aggs += [F.max(before).alias(f"_b_{c}"), F.max(share).alias(f"_s_{c}"),
                     _AGGS[fn](F.when(is_new, F.col(c))).alias(f"_n_{c}")]
            b, s, n = (F.col(f"_{x}_{c}") for x in "bsn")
            total = F.when(untouched | again, b).otherwise(_plus(b, s))
            now = F.when(untouched, s).otherwise(n)
            out += [_plus(total, now).cast(types[c]).alias(c), total.alias(f"_b_{c}"), now.alias(f"_s_{c}")]
        elif fn:
            aggs.append(_AGGS[fn](F.col(c)).alias(c))
            out.append(F.col(c))
        else:
            o = F.when(F.col(c).isNotNull(), F.coalesce(F.col(f"_o_{c}"), order) if stored else order)
            aggs += [F.max_by(F.col(c), o).alias(c), F.max(o).alias(f"_o_{c}")]
            out += [F.col(c), F.col(f"_o_{c}")]
    return rows.groupBy(*key).agg(*aggs).select(*out)


def _sum_type(column_type: str) -> str:
    return "double" if column_type in ("float", "double") else "bigint"


def running_count(rows: DataFrame, key: Iterable[str], name: str = "cnt") -> DataFrame:
    """Number of rows per key (the state of a running count table)."""
    return rows.groupBy(*_names(key)).agg(F.count(F.lit(1)).alias(name))
