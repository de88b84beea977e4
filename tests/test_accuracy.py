"""Queries without exact SQL: approximate estimates within their stated error, exact round trips."""

import json

from compare import duckdb_rows
from wardflow.operators.pump import STATE_COLUMNS
from wardflow.plans import detail, keyed, oracle, reports

SQL = oracle.all_sql()


def test_distinct_pumps_within_five_percent(spark, sf001):
    got = {(r.dt, r.hh): r.pumps for r in reports.approx_distinct_pumps_by_hour(spark, sf001).collect()}
    usable = SQL["late_arrival_profile"].split("SELECT factory_num, strftime")[0]
    exact = duckdb_rows(sf001, usable + """
        SELECT strftime(epoch_ms(ts + 28800000), '%Y-%m-%d'), CAST(hour(epoch_ms(ts + 28800000)) AS VARCHAR),
               count(DISTINCT factory_num) FROM usable GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for dt, hh, n in exact:
        assert abs(got[(dt, hh)] - n) <= 0.05 * n


def test_speed_quantiles_are_values_within_rank_error(spark, sf001):
    got = {r.drug_name: r for r in reports.approx_speed_quantiles_by_drug(spark, sf001).collect()}
    speeds = {}
    for r in detail.dwd_pump_detail(spark, sf001).select("drug_name", "speed").collect():
        if r.speed is not None:
            speeds.setdefault(r.drug_name, []).append(r.speed)
    assert set(got) == set(speeds)
    for drug, values in speeds.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[drug], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (drug, name)
            assert any((q - 0.01) * n <= rk <= (q + 0.01) * n + 1 for rk in ranks), (drug, name, v)


def test_change_events_round_trip(spark, sf001):
    events = keyed.external_log_events(spark, sf001)
    assert events.filter("op <> 'c' OR before IS NOT NULL").count() == 0
    inputs = {(r.partition_id, r.msg_offset): r for r in keyed.input_feed(spark, sf001).collect()}
    got = events.collect()
    assert len(got) == len(inputs)
    for e in got[:500]:
        after = json.loads(e.after)
        row = inputs[(e.partition_id, e.msg_offset)]
        assert list(after) == STATE_COLUMNS
        for c in STATE_COLUMNS:
            a, b = after[c], row[c]
            assert (a == b) if not isinstance(b, float) else abs(a - b) <= 1e-6 * max(1.0, abs(b))
