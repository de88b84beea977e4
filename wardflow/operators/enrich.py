"""Patient enrichment: the bed dimension, lookups and as-of joins.

Orders name a bed by department code, room and bed; pump and monitor rows by
department name, room and bed.  Both sides are reduced to the hashed
``location_id``.  The dimension holds one row per bed (the latest order), so
its size is bounded by the number of beds.  Adaptive execution broadcasts it
if its measured bytes allow it; otherwise the join sort-merges, and the
partitions of hot beds are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.location import location_id
from wardflow.operators.merge import latest_row
from wardflow.operators.scan import fill_forward, time_slot

PATIENT_COLUMNS = ["inpati_id", "p_name", "sex_name", "birthday", "advice_num", "reviewer_name",
                   "depart_code", "depart_name", "inpward_room", "inpward_bedno", "create_time",
                   "update_time"]
ORDER_COLUMNS = PATIENT_COLUMNS + ["ts", "dt"]


def order_rank() -> Column:
    """Order of orders at one bed: time, then order number (nulls lowest)."""
    return F.struct(F.col("ts"), F.col("advice_num"))


def with_order_location(orders: DataFrame, dept: str = "depart_code", room: str = "inpward_room",
                        bed: str = "inpward_bedno") -> DataFrame:
    """Orders with their ``location_id``; orders with a null location part are dropped."""
    return (orders.filter(F.col(dept).isNotNull() & F.col(room).isNotNull() & F.col(bed).isNotNull())
            .withColumn("location_id", _present_location_id(dept, room, bed)))


def _present_location_id(dept: str, room: str, bed: str):
    # The parts are known to be present, so the id is never null.  Saying so lets the
    # optimizer skip the null test it would otherwise add for the join key, which would
    # compute the hash a second time.
    return F.coalesce(location_id(dept, room, bed), F.lit(-1).cast("bigint"))


def with_fact_location(facts: DataFrame, dept: str = "dept_name", room: str = "room_no",
                       bed: str = "bed_no") -> DataFrame:
    """Device rows with their ``location_id`` (null when a part is null)."""
    return facts.withColumn("location_id", location_id(dept, room, bed))


def located_facts(facts: DataFrame, dept: str = "dept_name", room: str = "room_no",
                  bed: str = "bed_no") -> DataFrame:
    """Device rows whose three location parts are present, with their ``location_id``."""
    return (facts.filter(F.col(dept).isNotNull() & F.col(room).isNotNull() & F.col(bed).isNotNull())
            .withColumn("location_id", _present_location_id(dept, room, bed)))


def patient_dimension(orders: DataFrame, dept: str = "depart_code") -> DataFrame:
    """Current patient per bed: the order with the greatest (ts, advice_num) per ``location_id``."""
    located = with_order_location(orders, dept=dept)
    tiebreak = F.struct(order_rank().alias("_r"), F.struct(*PATIENT_COLUMNS).alias("_p"))
    return latest_row(located, ["location_id"], tiebreak, ["location_id"] + PATIENT_COLUMNS)


def lookup_join(facts: DataFrame, dim: DataFrame, key: str = "location_id") -> DataFrame:
    """Inner equi-join of facts to the dimension as it stands now; unmatched facts are dropped.

    Adaptive execution broadcasts the dimension if its measured bytes are under the session's
    threshold; otherwise the join sort-merges, with hot keys split.
    """
    return facts.join(dim, key, "inner")


def as_of_join(facts: DataFrame, orders: DataFrame, fact_order: list[str],
               slot_ms: int = 60_000) -> DataFrame:
    """Attach to each fact the patient columns of the latest order at its bed at the fact's time.

    ``facts`` carry ``location_id`` and ``ts``; ``orders`` are located orders.
    Facts and orders are merged into one time-ordered scan per bed (orders
    before facts at equal time, orders by order number), and the last order
    seen is carried forward.  The scan is split into buckets of whole slots of
    ``slot_ms``, so a busy bed never lands in one task and no pairs of facts and
    orders are ever formed.  Facts without a location scan under salted keys
    no order has, so they keep null patient columns.
    """
    patient = F.struct(*[F.col(c) for c in PATIENT_COLUMNS])
    fact_cols = facts.columns
    f = facts.select(*[F.col(c) for c in fact_cols],
                     F.coalesce(F.col("location_id"), _no_location_key(fact_cols)).alias("_loc"),
                     F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_adv"),
                     F.lit(None).cast(patient_type(orders)).alias("_pat"))
    o = orders.select(*[F.lit(None).cast(t).alias(c) if c not in ("location_id", "ts")
                        else F.col(c) for c, t in facts.dtypes],
                      F.col("location_id").alias("_loc"),
                      F.lit(0).alias("_kind"), F.col("advice_num").alias("_adv"), patient.alias("_pat"))
    both = f.unionByName(o)
    order = ["ts", "_kind", "_adv", "_pat"] + [c for c in fact_order if c != "ts"]
    filled = fill_forward(both, ["_loc"], order, time_slot(F.col("ts"), slot_ms),
                          F.col("_pat"), "_fill")
    return filled.filter(F.col("_kind") == 1).select(
        *fact_cols, *[F.col("_fill")[c].alias(c) for c in PATIENT_COLUMNS])


def latest_before(facts: DataFrame, events: DataFrame, key: str, tie: list[str], value: list[str],
                  slot_ms: int = 60_000) -> DataFrame:
    """``facts`` with ``_found``: columns ``value`` of the last event of their key at or before their ``ts``.

    Both sides have ``key`` (a bed's location id, or a text that is never null) and ``ts``; of events at one time, the greatest by ``tie`` counts,
    nulls lowest.  ``_found`` is null where there is none, and for facts with a null key.  As in ``as_of_join``,
    both sides go through one ordered scan in buckets, so no pairs are formed and a busy bed is split.
    """
    row, order = F.struct(*facts.columns), F.struct(*tie)
    kinds = events.select(order.alias("t"), F.struct(*value).alias("v")).schema
    nowhere = _no_location_key(facts.columns).cast(facts.schema[key].dataType)
    f = facts.select(row.alias("_fact"), F.coalesce(F.col(key), nowhere).alias("_key"), "ts",
                     F.lit(1).alias("_kind"), F.lit(None).cast(kinds["t"].dataType).alias("_tie"),
                     F.lit(None).cast(kinds["v"].dataType).alias("_value"))
    e = events.select(F.lit(None).cast(f.schema["_fact"].dataType).alias("_fact"), F.col(key).alias("_key"), "ts",
                      F.lit(0).alias("_kind"), order.alias("_tie"), F.struct(*value).alias("_value"))
    filled = fill_forward(f.unionByName(e), ["_key"], ["ts", "_kind", "_tie"], time_slot(F.col("ts"), slot_ms),
                          F.col("_value"), "_found")
    return filled.filter("_kind = 1").select("_fact.*", "_found")


# Facts without a location scan under negative keys, which no order has (hashed ids are
# never negative).  They are salted over several keys so that they do not form one hot group.
_NO_LOCATION_SALT = 64


def _no_location_key(cols: list[str]):
    return F.lit(-2) - F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(_NO_LOCATION_SALT))


def patient_type(orders: DataFrame) -> str:
    types = dict(orders.dtypes)
    return "struct<" + ",".join(f"{c}:{types[c]}" for c in PATIENT_COLUMNS) + ">"
