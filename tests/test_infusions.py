"""Silent pump alerts over restarts, and pseudonyms of the research extract. All messages here are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wardflow.operators import scan
from wardflow.plans import infusions
from wardflow.sources.topics import RAW_TOPIC_SCHEMA
from wardflow.streaming.silences import alert_writer, silent_pump_stream, silent_pumps

START = dt.datetime(2026, 3, 2, 8, 0, 0)


def message(offset, seconds, pump, state="0x02", ts=None, drug="saline"):
    value = {"data": {"factoryNum": pump, "state": state, "drugName": drug}, "ts": seconds * 1000 if ts is None else ts}
    return 0, offset, START + dt.timedelta(seconds=seconds), pump, json.dumps(value)


def test_alerts_are_raised_during_the_silence_and_once(spark, scratch):
    def arrive(*rows):
        spark.createDataFrame(rows, RAW_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        messages = spark.readStream.schema(RAW_TOPIC_SCHEMA).parquet(f"{scratch}/topic")
        silent_pump_stream(messages, f"{scratch}/out", f"{scratch}/progress", available_now=True).awaitTermination()
        seconds = lambda at: None if at is None else int((at - START).total_seconds())
        return sorted((r.factory_num, seconds(r.silent_from), seconds(r.back_at), r.drug_name) for r in silent_pumps(spark, f"{scratch}/out").collect())

    # An unusable message is no sign of a pump, but moves the time on.
    assert arrive((0, 0, START, None, "no JSON")) == []
    assert arrive(message(1, 0, "a"), message(2, 10, "b", state="0x01"), message(3, 60, "c")) == []
    assert arrive(message(4, 61, "c")) == [("a", 0, None, "saline")]
    # A replay of an old message changes nothing, and the silence goes on.
    assert arrive(message(1, 0, "a"), message(5, 100, "c")) == [("a", 0, None, "saline")]
    # An older reading that arrives late ends the silence but not the pump's status.
    assert arrive(message(6, 120, "a", state="0x01", ts=-5), message(7, 160, "c")) == [("a", 0, 120, "saline")]
    assert arrive(message(8, 181, "c", drug="other")) == [("a", 0, 120, "saline"), ("a", 120, None, "saline")]
    feed = alert_writer(f"{scratch}/out").feed(spark).filter("row_kind in ('+I', '+U')")
    assert feed.groupBy("factory_num", "silent_from", "back_at").count().filter(F.col("count") > 1).isEmpty()
    assert feed.count() == 3


def test_extract_has_stable_pseudonyms_and_no_identities(spark, odd):
    extract = lambda secret=None: infusions.infusion_research_extract(spark, odd, secret).collect()
    first, again, other = extract(b"one"), extract(b"one"), extract(b"two")
    people = {r.person for r in first}
    assert sorted(map(str, first)) == sorted(map(str, again)) and not people & {r.person for r in other}
    records = infusions.infusion_records(spark, odd).filter("inpati_id is not null").collect()
    ids = {r.inpati_id for r in records}
    assert len(people) == len(ids) and not people & ids and len(first) == len(records)
    assert sorted(r.duration_ms for r in first) == sorted(r.end_ts - r.start_ts for r in records)
    began = {i: min(r.start_ts for r in records if r.inpati_id == i) for i in ids}
    assert sorted(r.since_first_ms for r in first) == sorted(r.start_ts - began[r.inpati_id] for r in records)


def test_stretches_store_their_rows_once_and_cross_buckets(spark, monkeypatch):
    stored, store = [], scan.materialize
    monkeypatch.setattr(scan, "materialize", lambda df: stored.append(df) or store(df))
    monkeypatch.setattr(scan, "BUCKET_ROWS", 3)
    volumes = [1, 2, 3, 4, 5, 6, 7, 2, 3, 4, 5, 1]
    readings = spark.createDataFrame([("a", 60_000 * i, ml) for i, ml in enumerate(volumes)], "factory_num string, ts long, ml long")
    begins = F.col("_prev").isNull() | (F.col("ml") < F.col("_prev.ml"))
    got = infusions._stretches(readings, ["ml"], begins).orderBy("ts").collect()
    assert [r.start_ts // 60_000 for r in got] == [0] * 7 + [7] * 4 + [11]
    assert len(stored) == 1
