"""Builders of small landed tables for tests: rows are written where the plans read them."""

from __future__ import annotations

import datetime as dt
import json


UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)

MESSAGE_SCHEMA = "partition_id int, msg_offset bigint, broker_ts timestamp, msg_key string, value string"

FRAME_FIELDS = [("factoryNum", "string"), ("equType", "string"), ("equNum", "string"),
                ("workSta", "string"), ("deptName", "string"), ("roomNo", "string"),
                ("bedNo", "string"), ("state", "string"), ("drugName", "string"),
                ("injectMode", "string"), ("presetValue", "float"), ("speed", "float"),
                ("alreadyInjectTime", "int"), ("remainTime", "int"),
                ("alreadyInjectValue", "float"), ("residual", "float"), ("alarm1", "string"),
                ("alarm2", "string"), ("alarm3", "string"), ("alarm4", "string"),
                ("pressureValue", "float"), ("pressureUint", "string")]
FRAME_SCHEMA = ("partition_id int, msg_offset bigint, broker_ts timestamp, "
                + ", ".join(f"{n} {t}" for n, t in FRAME_FIELDS) + ", ts bigint")

FRAGMENT_SCHEMA = ("partition_id int, msg_offset bigint, broker_ts timestamp, startDate string, "
                   "equId string, deptName string, roomNo string, bedNo string, HR string, "
                   "PVCs string, RR string, SpO2 string, PR string, ts bigint")

ORDER_SCHEMA = ("inpati_id string, p_name string, sex_name string, birthday string, "
                "advice_num string, reviewer_name string, depart_code string, depart_name string, "
                "inpward_room string, inpward_bedno string, create_time string, "
                "update_time string, ts bigint, dt string")

WORD_SCHEMA = "partition_id int, msg_offset bigint, broker_ts timestamp, word string"


def at(seconds: float) -> dt.datetime:
    """Broker time ``seconds`` after a fixed instant."""
    return BASE + dt.timedelta(seconds=seconds)


def frame(offset: int, broker_s: float, ts: int, partition: int = 0, **fields) -> tuple:
    values = {n: None for n, _ in FRAME_FIELDS}
    values.update(fields)
    return (partition, offset, at(broker_s), *[values[n] for n, _ in FRAME_FIELDS], ts)


def envelope(data: dict, ts=1685417984666, host="127.0.0.1", **extra) -> str:
    env = {"host": host, "port": 10003, "code": -1, "header": {}, "data": data, "ts": ts}
    env.update(extra)
    return json.dumps(env, ensure_ascii=False)


# Sample reading of the mock sender; bed A.
SAMPLE_DATA = {
    "factoryNum": "mkt-hp-30-1001", "equType": "0x00", "equNum": "mkt-hp-30-equ-1001",
    "workSta": "work-sta-1001", "deptName": "手术室:ICU", "roomNo": "ICU-601", "bedNo": "601-01",
    "state": "0x02", "drugName": "新冠生物", "injectMode": "0x02", "presetValue": 12.345,
    "speed": 6.04, "alreadyInjectTime": 65, "remainTime": 35, "alreadyInjectValue": 10.001,
    "residual": 2, "alarm1": format(1, "032b"), "alarm2": format(2, "032b"),
    "alarm3": format(3, "032b"), "alarm4": format(4, "032b"), "pressureValue": 30.01,
    "pressureUint": "0x03",
}


def write_tables(spark, folder: str, **tables) -> str:
    """Write each ``name=(rows, schema)`` as ``folder/name.parquet``; returns ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder

