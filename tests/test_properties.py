"""Properties checked against brute-force Python on small random inputs (odd rows included)."""

import random

import pytest
from pyspark.sql import functions as F

from compare import diff
from wardflow.operators.changes import changes_per_group
from wardflow.operators.enrich import PATIENT_COLUMNS, as_of_join
from wardflow.operators.merge import latest_row, merge_partial_update
from wardflow.operators import scan
from wardflow.operators.scan import fill_forward, previous_row, row_buckets, running_position, time_slot


def _rows(seed, n=300, keys=("hot", "k1", "k2", None)):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(keys)
        out.append((k, rnd.randrange(0, 50_000), i, rnd.choice([None, 1, 2, 3])))
    return out


SCHEMA = "k string, t bigint, seq int, v int"


def test_buckets_of_a_busy_key_are_bounded(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    sizes = row_buckets(df, ["k"], time_slot(F.col("t"), 100), 500, "b").groupBy("k", "b").count()
    assert sizes.agg(F.max("count")).first()[0] <= 550
    assert sizes.filter("k = 0").count() == 20


@pytest.mark.parametrize("bucket_rows", [1, 20, 200_000])
def test_scans_equal_unsplit_windows(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(scan, "BUCKET_ROWS", bucket_rows)
    rows = [r for r in _rows(1) if r[0] is not None]
    df = spark.createDataFrame(rows, SCHEMA)
    order = ["t", "seq"]
    for width in (1_000, 7_000, 10**9):
        b = time_slot(F.col("t"), width)
        prev = {r.seq: (r.p.seq if r.p else None)
                for r in previous_row(df, ["k"], order, b, ["seq"], name="p").collect()}
        fill = {r.seq: r.f for r in fill_forward(df, ["k"], order, b, F.col("v"), "f").collect()}
        pos = {r.seq: r.pos for r in running_position(df, ["k"], order, b, "pos").collect()}
        by_key = {}
        for r in sorted(rows, key=lambda r: (r[1], r[2])):
            by_key.setdefault(r[0], []).append(r)
        for k, rs in by_key.items():
            last_v = None
            for i, r in enumerate(rs):
                assert prev[r[2]] == (rs[i - 1][2] if i else None)
                last_v = r[3] if r[3] is not None else last_v
                assert fill[r[2]] == last_v
                assert pos[r[2]] == i + 1


def test_global_position_without_key(spark):
    rows = [r for r in _rows(2)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: r.pos for r in running_position(df, [], ["t", "seq"], time_slot(F.col("t"), 5000)).collect()}
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == want


def test_partial_update_and_latest_row(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.k: r.v for r in merge_partial_update(df, ["k"], F.col("seq"), ["k", "v"]).collect()}
    want = {}
    for k, _, seq, v in sorted(rows, key=lambda r: r[2]):
        want.setdefault(k, None)
        if v is not None:
            want[k] = v
    assert got == want
    latest = {r.k: r.seq for r in latest_row(df, ["k"], F.struct("t", "seq"), ["k", "seq"]).collect()}
    assert latest == {k: max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2]))[2]
                      for k in {r[0] for r in rows}}


def test_feed_rebuilds_state(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice("abc"), rnd.randrange(5), rnd.randrange(100), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, c int, t int, seq int")
    feed = changes_per_group(df, ["k"], ["k", "t", "seq"], F.struct("t", "seq"), "c", "latest")
    state = {}
    for r in sorted(feed.collect(), key=lambda r: (r.c, r.row_kind != "-U" and r.row_kind != "-D")):
        if r.row_kind in ("-U", "-D"):
            assert state.pop(r.k) == (r.t, r.seq)
        else:
            assert r.k not in state
            state[r.k] = (r.t, r.seq)
    want = {k: max(((t, s) for kk, _, t, s in rows if kk == k)) for k in "abc"}
    assert state == want


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(5)
    facts = [(rnd.choice([1, 2, None]), rnd.randrange(0, 10 * 86_400_000), f"f{i}") for i in range(200)]
    orders = []
    for i in range(40):
        loc = rnd.choice([1, 2, 3])
        ts = rnd.randrange(0, 10 * 86_400_000) if i % 7 else facts[i][1]   # some exactly at a fact
        orders.append((loc, ts, str(rnd.randrange(5)), f"p{i}"))
    orders.append(orders[3])                                                # a repeated order
    f = spark.createDataFrame(facts, "location_id bigint, ts bigint, factory_num string")
    o = spark.createDataFrame(
        [(loc, ts, adv, pid) + (None,) * (len(PATIENT_COLUMNS) - 2) for loc, ts, adv, pid in orders],
        "location_id bigint, ts bigint, advice_num string, inpati_id string, "
        + ", ".join(f"{c} string" for c in PATIENT_COLUMNS if c not in ("advice_num", "inpati_id")))
    got = {r.factory_num: r.inpati_id for r in as_of_join(f, o, ["factory_num"], slot_ms=86_400_000).collect()}
    for loc, ts, name in facts:
        cands = [(ots, adv, pid) for oloc, ots, adv, pid in orders if loc is not None and oloc == loc and ots <= ts]
        assert got[name] == (max(cands)[2] if cands else None), name


def test_commit_feed_rebuilds_daily_state(spark, sf001, odd):
    from wardflow.operators.pump import STATE_COLUMNS
    from wardflow.plans import keyed
    for tables in (sf001, odd):
        feed = keyed.changes_per_commit(spark, tables)
        # The last change of each key, with retractions ordered before their replacement.
        step = F.struct(F.col("commit_id"), F.when(F.col("row_kind").isin("-U", "-D"), 0).otherwise(1))
        last = latest_row(feed, ["dt", "factory_num"], step, STATE_COLUMNS + ["row_kind"])
        rebuilt = last.filter(F.col("row_kind").isin("+I", "+U")).select(*STATE_COLUMNS)
        assert not diff(rebuilt.collect(), keyed.daily_pump_state(spark, tables).collect())
