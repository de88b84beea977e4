"""Brute-force checks of the bed hash and of run stamping on generated input."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wardflow.functions.location import location_id
from wardflow.operators import scan
from wardflow.operators.runs import stamp_runs
from tables import at


def java_trim(s: str) -> str:
    """Trim characters up to U+0020 from both ends."""
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def bed_hash(dept: str, room: str, bed: str) -> int:
    s = java_trim(dept) + java_trim(room) + java_trim(bed)
    units = s.encode("utf-16-be")
    h = 0
    for k in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[k:k + 2], "big")) & 0xFFFFFFFF
    return (h ^ (h >> 16)) & 0x7FFFFFFF


TEXT = st.text(alphabet=st.one_of(st.characters(max_codepoint=0x2FFF),
                                  st.sampled_from(["\t", " ", "　", "😀", "中", "\x01"])),
               max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=150, max_size=150))
def test_bed_hash_matches_utf16_fold(spark, triples):
    df = spark.createDataFrame(triples, "d string, r string, b string")
    got = [r[0] for r in df.select(location_id("d", "r", "b")).collect()]
    assert got == [bed_hash(*t) for t in triples]


def test_run_stamps_match_sequential_scan(spark, monkeypatch):
    rnd = random.Random(7)
    rows, off = [], 0
    for pump in ["hot"] * 6 + ["a", "b"]:
        t = rnd.randrange(0, 10**6)
        for _ in range(rnd.randrange(20, 60)):
            off += 1
            t += rnd.choice([1000, 30000, 60000, 60001, 90000, -70000])
            rows.append((pump, max(t, 0), at(off * 7), 0, off))
    rows.sort(key=lambda r: r[4])
    df = spark.createDataFrame(rows, "factory_num string, ts bigint, broker_ts timestamp, partition_id int, msg_offset bigint")
    want, state = {}, {}
    for pump, ts, _, _, offset in rows:
        last, start = state.get(pump, (None, None))
        if last is None or ts - last > 60000:
            start = ts
        state[pump] = (ts, start)
        want[offset] = start
    for slot_ms in (5_000, 60_000, 10**9):
        for bucket_rows in (1, 200_000):
            monkeypatch.setattr(scan, "BUCKET_ROWS", bucket_rows)
            got = {r.msg_offset: r.run_start for r in stamp_runs(df, slot_ms=slot_ms).collect()}
            assert got == want
