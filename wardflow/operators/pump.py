"""Layout of an infusion-pump reading and its typed conversions.

A pump reports 22 payload fields.  On the wire they are camelCase; stored
tables use snake_case.  Five measures are 32-bit floats and two durations
are integers; everything else is text.  ``pressureUint`` is the field's
wire name and is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 22 payload fields of a pump reading: wire name, stored name, type.
PUMP_FIELDS = [
    ("factoryNum", "factory_num", "string"),
    ("equType", "equ_type", "string"),
    ("equNum", "equ_num", "string"),
    ("workSta", "work_sta", "string"),
    ("deptName", "dept_name", "string"),
    ("roomNo", "room_no", "string"),
    ("bedNo", "bed_no", "string"),
    ("state", "state", "string"),
    ("drugName", "drug_name", "string"),
    ("injectMode", "inject_mode", "string"),
    ("presetValue", "preset_value", "float"),
    ("speed", "speed", "float"),
    ("alreadyInjectTime", "already_inject_time", "int"),
    ("remainTime", "remain_time", "int"),
    ("alreadyInjectValue", "already_inject_value", "float"),
    ("residual", "residual", "float"),
    ("alarm1", "alarm1", "string"),
    ("alarm2", "alarm2", "string"),
    ("alarm3", "alarm3", "string"),
    ("alarm4", "alarm4", "string"),
    ("pressureValue", "pressure_value", "float"),
    ("pressureUint", "pressure_uint", "string"),
]

WIRE_NAMES = [w for w, _, _ in PUMP_FIELDS]
PAYLOAD_COLUMNS = [s for _, s, _ in PUMP_FIELDS]
FIELD_TYPES = {w: t for w, _, t in PUMP_FIELDS}
SNAKE = {w: s for w, s, _ in PUMP_FIELDS}

# Columns of a daily pump state row: the payload, the device time and its local day.
STATE_COLUMNS = PAYLOAD_COLUMNS + ["ts", "dt"]

# Fields of a normalised effective reading, in record order.
EFFECTIVE_FIELDS = [
    "tableName", "host", "port", "factoryNum", "equType", "equNum", "ts", "presetValue", "speed",
    "alreadyInjectTime", "remainTime", "alreadyInjectValue", "residual", "pressureValue",
    "pressureUint", "workSta", "drugName", "injectMode", "deptName", "roomNo", "bedNo",
]

# Columns of the effective-reading detail table, before its dt and hh.
DETAIL_COLUMNS = [
    "factory_num", "equ_type", "equ_num", "preset_value", "speed", "already_inject_time",
    "remain_time", "already_inject_value", "residual", "pressure_value", "work_sta", "drug_name",
    "inject_mode", "dept_name", "room_no", "bed_no", "ts",
]


def typed_field(data: Column, wire: str) -> Column:
    """One payload field from a string map, converted to its type; text that does not convert is null."""
    v = data.getItem(wire)
    t = FIELD_TYPES.get(wire, "string")
    return v if t == "string" else v.try_cast(t)


def payload_from_map(data: Column, naming: str = "snake") -> list[Column]:
    """The 22 typed payload columns of a reading held as a map from wire name to text."""
    return [typed_field(data, w).alias(s if naming == "snake" else w) for w, s, _ in PUMP_FIELDS]


def payload_from_frame(prefix: str = "") -> list[Column]:
    """The 22 payload columns of a flat frame, renamed to their stored names."""
    return [F.col(prefix + w).alias(s) for w, s, _ in PUMP_FIELDS]
