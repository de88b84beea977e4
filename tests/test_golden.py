"""Golden cases: change-feed traces, run stamps, sample envelope, fragments and orders."""

import pytest

from tables import (FRAGMENT_SCHEMA, FRAME_SCHEMA, MESSAGE_SCHEMA, ORDER_SCHEMA, SAMPLE_DATA, at,
                    envelope, frame, write_tables)
from wardflow.plans import detail, keyed, streams


def _frames(spark, scratch, values_by_commit, ts_step=1000):
    """One pump, one day; commit i holds the listed speed values in order."""
    rows, off = [], 0
    for c, values in enumerate(values_by_commit):
        for v in values:
            off += 1
            rows.append(frame(off, c * 60 + off, 1772400000000 + off * ts_step,
                              factoryNum="P1", speed=float(v)))
    return write_tables(spark, scratch, pump_frames=(rows, FRAME_SCHEMA))


def _speeds(df, lead):
    return [tuple(r) for r in df.orderBy(*lead).select(*lead, "row_kind", "speed").collect()]


def test_lookup_feed_trace(spark, scratch):
    d = _frames(spark, scratch, [[70], [80], [90, 100]])
    got = keyed.changes_per_commit(spark, d)
    rows = sorted((r.commit_id, r.row_kind, r.speed) for r in got.collect())
    c = sorted({r[0] for r in rows})
    assert [(r[1], r[2]) for r in sorted(rows, key=lambda x: (x[0], x[1] != "-U" and x[1] != "+I"))] == [
        ("+I", 70.0), ("-U", 70.0), ("+U", 80.0), ("-U", 80.0), ("+U", 100.0)]
    assert len(c) == 3


def test_full_compaction_every_commit_equals_lookup(spark, scratch):
    d = _frames(spark, scratch, [[70], [80], [90, 100]])
    a = {tuple(r) for r in keyed.changes_per_compaction(spark, d, every_n=1).collect()}
    b = {tuple(r) for r in keyed.changes_per_commit(spark, d).collect()}
    assert a == b


def test_input_feed_trace(spark, scratch):
    d = _frames(spark, scratch, [[70], [80], [90, 100]])
    got = [(r.row_kind, r.speed) for r in keyed.input_feed(spark, d).orderBy("msg_offset").collect()]
    assert got == [("+I", 70.0), ("+I", 80.0), ("+I", 90.0), ("+I", 100.0)]


def test_record_feed_trace(spark, scratch):
    d = _frames(spark, scratch, [[70], [80], [90, 100]])
    got = keyed.record_feed(spark, d).collect()
    order = {"-U": 0, "+U": 1, "+I": 0}
    got = [(r.row_kind, r.speed) for r in sorted(got, key=lambda r: (r.msg_offset, order[r.row_kind]))]
    assert got == [("+I", 70.0), ("-U", 70.0), ("+U", 80.0), ("-U", 80.0), ("+U", 90.0),
                   ("-U", 90.0), ("+U", 100.0)]


def test_snapshot_diff_trace(spark, scratch):
    d = _frames(spark, scratch, [[100], [110, 120]])
    commits = sorted({r[0] for r in keyed.input_feed(spark, d).select("commit_id").collect()})
    got = keyed.snapshot_diff_feed(spark, d, commits[0], commits[1]).collect()
    assert sorted((r.row_kind, r.speed) for r in got) == [("+U", 120.0), ("-U", 100.0)]


def test_late_frame_loses_and_ties_go_to_later_arrival(spark, scratch):
    rows = [frame(1, 0, 2000, factoryNum="P", speed=1.0),
            frame(2, 1, 1000, factoryNum="P", speed=2.0),      # late: older ts loses
            frame(3, 2, 2000, factoryNum="P", speed=3.0),      # same ts, later arrival wins
            frame(3, 2, 2000, factoryNum="P", speed=3.0),      # replay of the same frame
            frame(4, 3, 5000, factoryNum=None, speed=9.0)]     # no pump number: skipped
    d = write_tables(spark, scratch, pump_frames=(rows, FRAME_SCHEMA))
    got = keyed.daily_pump_state(spark, d).collect()
    assert [(r.factory_num, r.speed, r.ts) for r in got] == [("P", 3.0, 2000)]


def test_aggregate_merge_and_repeated_commit(spark, scratch):
    rows = [frame(1, 0, 1000, factoryNum="P", speed=5.0, alreadyInjectValue=1.5, drugName="a"),
            frame(2, 60, 2000, factoryNum="P", speed=3.0, alreadyInjectValue=2.0, drugName=None),
            frame(2, 60, 2000, factoryNum="P", speed=3.0, alreadyInjectValue=2.0, drugName=None)]
    d = write_tables(spark, scratch, pump_frames=(rows, FRAME_SCHEMA))
    r = keyed.daily_pump_aggregate_merge(spark, d).collect()[0]
    assert (r.speed, r.already_inject_value, r.drug_name, r.ts) == (5.0, 3.5, "a", 2000)


def _messages(rows):
    return (rows, MESSAGE_SCHEMA)


def test_run_stamps_vectors(spark, scratch):
    def run(ts_list, slot_ms):
        rows = [(0, i, at(i), "P", envelope(dict(SAMPLE_DATA, factoryNum="P"), ts=t))
                for i, t in enumerate(ts_list)]
        d = write_tables(spark, scratch, pump_messages=_messages(rows))
        got = streams.run_stamped_messages(spark, d, slot_ms=slot_ms).orderBy("msg_offset")
        return [r.run_start for r in got.collect()]
    for bucket in (3_600_000, 1000):     # one bucket, and one bucket per message
        assert run([0, 60000, 120001], bucket) == [0, 0, 120001]
        assert run([0, 50000, 10000, 80000], bucket) == [0, 0, 0, 80000]
        assert run([0, 60001, 60002, 200000, 200100], bucket) == [0, 60001, 60001, 200000, 200000]


def test_fragments_assemble(spark, scratch):
    c, a = ("nxyk", "1", "1"), ("手术室:ICU", "ICU-601", "601-01")
    frags = [(c, 1687673829100, "78", "0", None, None, None),
             (c, 1687673829100, None, None, "23", None, None),
             (c, 1687673829100, None, None, None, "97", "74"),
             (c, 1687673829100, None, None, None, "100", "74"),
             (a, 1687673830000, "78", "0", None, None, None),
             (a, 1687673830000, None, None, "23", None, None),
             (a, 1687673830000, None, None, None, "97", "74")]
    rows = [(0, i, at(i), "2023-06-25 14:17:09", "10001" if bed == c else "10002", *bed, *v, ts)
            for i, (bed, ts, *v) in enumerate(frags)]
    orders = [("A-1001", "tan", None, None, "1", None, "手术室:ICU", "手术室:ICU", "ICU-601", "601-01",
               "2023-06-22 11-26-02", "2023-06-22 11-26-02", 1687404362505, "2023-06-22"),
              ("A-1002", "cheng", None, None, "2", None, "手术室:ICU2", "手术室:ICU2", "ICU-602",
               "602-02", "2023-06-23 16-47-09", "2023-06-23 16-47-09", 1687404281309, "2023-06-23"),
              ("A-1001", "tan2", None, None, "3", None, "手术室:ICU", "手术室:ICU", "ICU-601",
               "601-01", "2023-06-22 11-26-03", "2023-06-22 11-26-04", 1687404363505, "2023-06-22")]
    d = write_tables(spark, scratch, monitor_fragments=(rows, FRAGMENT_SCHEMA),
                     inpatient_orders=(orders, ORDER_SCHEMA))
    v = {r.bed_no: (r.hr, r.pvcs, r.rr, r.spo2, r.pr)
         for r in detail.dwd_vitals_assembly(spark, d).collect()}
    assert v == {"1": ("78", "0", "23", "100", "74"), "601-01": ("78", "0", "23", "97", "74")}
    dim = {r.inpward_bedno: r.p_name for r in detail.dim_patient_by_bed(spark, d).collect()}
    assert dim == {"601-01": "tan2", "602-02": "cheng"}
    enriched = detail.dws_vitals_with_patient(spark, d, proc_time="t").collect()
    assert [(r.bed_no, r.p_name, r.update_time) for r in enriched] == [
        ("601-01", "tan2", "2023-06-22 11-26-04")]


def test_deletes_are_an_error_unless_ignored(spark, sf001):
    with pytest.raises(Exception, match="delete row met"):
        keyed.state_ignoring_deletes(spark, sf001, ignore_delete=False).collect()
