"""Pump envelope messages: parsing, quarantine reasons, flattening, effective readings.

An envelope is one JSON object per message: a gateway address (``host`` or
``ip``), ``port``, ``code``, a ``header`` object, optionally ``startWindow``,
the pump's ``data`` object and the device time ``ts``.  Firmware sends
numbers either as JSON numbers or as quoted strings, so every scalar is read
as text and converted afterwards; text that does not convert is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.text import is_blank, not_blank, series_name
from wardflow.functions.time import DEFAULT_ZONE, event_time, local_day, local_hour
from wardflow.operators.pump import EFFECTIVE_FIELDS, payload_from_map, typed_field

_S = T.StringType()
_MAP = T.MapType(T.StringType(), T.StringType())
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The envelope stands between a field name and an end marker. Text after its closing brace
# spoils the document or hides the marker, so it cannot pass as a good message. A field of
# another kind than its type (data as a quoted string, say) is null.
_WRAPPED = T.StructType([
    T.StructField("v", T.StructType([
        T.StructField("host", _S), T.StructField("ip", _S), T.StructField("port", _S),
        T.StructField("code", _S), T.StructField("header", _MAP), T.StructField("startWindow", _S),
        T.StructField("data", _MAP), T.StructField("ts", _S)])),
    T.StructField("end", _S)])

# A JSON number outside of strings, after everything since the last one.
_NUMBER = (r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?![\w.+-])')

ENVELOPE_COLUMNS = ["is_object", "host", "ip", "port", "code", "header", "start_window", "data",
                    "ts_text", "ts"]


def parse_envelopes(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed envelope to each message row.

    Added columns: ``is_object`` (the value is a JSON object), ``host``, ``ip``,
    ``port``, ``code``, ``header`` (map, null if absent), ``start_window``,
    ``data`` (map from field name to text, null if absent or not an object),
    ``ts_text`` and ``ts`` (BIGINT, null unless an integer).  The value is
    ``ts_text`` and ``ts`` (BIGINT, null unless an integer).  Numbers keep
    their text exactly as sent.
    """
    keep = messages.columns
    quoted = F.regexp_replace(F.col(value_col), F.lit(_NUMBER), F.lit('$1"$2"'))
    document = F.concat(F.lit('{"v":'), quoted, F.lit(',"end":"1"}'))
    # The parse sits inside a one-element explode: filters on parsed fields then stay above
    # it instead of being pushed below with the parse copied into them, so each message is
    # parsed once.
    parsed = messages.select(*keep, F.explode(F.array(F.from_json(document, _WRAPPED, _STRICT))).alias("_j"))
    is_object = F.coalesce(F.col("_j.end").isNotNull() & F.col("_j.v").isNotNull(), F.lit(False))
    rows = parsed.select(*keep, is_object.alias("is_object"), F.when(is_object, F.col("_j.v")).alias("_v"))
    field = lambda name: F.col(f"_v.{name}")
    return rows.select(
        *keep, "is_object", field("host").alias("host"), field("ip").alias("ip"),
        field("port").try_cast("bigint").alias("port"),
        field("code").try_cast("bigint").alias("code"),
        field("header").alias("header"),
        field("startWindow").try_cast("bigint").alias("start_window"),
        field("data").alias("data"),
        field("ts").alias("ts_text"),
        field("ts").try_cast("bigint").alias("ts"))


def envelope_rows(parsed: DataFrame) -> DataFrame:
    """Typed envelope rows of the messages that are JSON objects, with their event time."""
    return (parsed.filter("is_object")
            .select("partition_id", "msg_offset", "host", "ip", "port", "code", "header",
                    "start_window", "data", "ts", event_time("ts").alias("event_time")))


# Reasons a message cannot be landed, in the order they are tested.
QUARANTINE_REASONS = ["null_value", "blank", "not_object", "no_data", "no_ts", "no_factory_num"]


def quarantine_reason(value_col: str = "value") -> Column:
    """First reason that applies to a parsed message, or null when it can be landed."""
    v = F.col(value_col)
    fn = F.col("data").getItem("factoryNum")
    return (F.when(v.isNull(), "null_value")
            .when(is_blank(v), "blank")
            .when(~F.col("is_object"), "not_object")
            .when(F.col("data").isNull(), "no_data")
            .when(F.col("ts").isNull(), "no_ts")
            .when(fn.isNull() | (fn == ""), "no_factory_num"))


def filter_blank(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop null lines and lines of white space only."""
    return lines.filter(not_blank(value_col))


def filter_time_bound(rows: DataFrame, bound_ms: int, ts_col: str = "ts") -> DataFrame:
    """Keep rows whose device time is at or before ``bound_ms``."""
    return rows.filter(F.col(ts_col) <= F.lit(bound_ms))


def filter_effective(parsed: DataFrame, state: str = "0x02") -> DataFrame:
    """Keep parsed messages whose pump state is exactly ``state`` (case and spaces matter)."""
    return parsed.filter(F.col("is_object") & (F.col("data").getItem("state") == F.lit(state)))


def flatten_envelope(parsed: DataFrame, zone: str = DEFAULT_ZONE,
                     keep: list[str] | None = None) -> DataFrame:
    """Flat ODS row of a host envelope: 22 typed payload columns, host, port, code, header, ts, dt, hh."""
    return parsed.select(
        *(keep or []), *payload_from_map(F.col("data")),
        F.col("host"), F.col("port"), F.col("code"),
        F.coalesce(F.col("header"), F.create_map().cast(_MAP)).alias("header"),
        F.col("ts"), local_day("ts", zone).alias("dt"), local_hour("ts", zone).alias("hh"))


def flatten_envelope_windowed(parsed: DataFrame, zone: str = DEFAULT_ZONE,
                              keep: list[str] | None = None) -> DataFrame:
    """Flat row of a windowed envelope: payload, ip, port, code, header, start_window, ts, dt."""
    return parsed.select(
        *(keep or []), *payload_from_map(F.col("data")),
        F.col("ip"), F.col("port"), F.col("code"),
        F.coalesce(F.col("header"), F.create_map().cast(_MAP)).alias("header"),
        F.col("start_window"), F.col("ts"), local_day("ts", zone).alias("dt"))


def effective_columns() -> list[Column]:
    """Columns of a typed effective reading, computed from a parsed envelope."""
    data = F.col("data")
    special = {
        "tableName": series_name(data.getItem("factoryNum")),
        "host": F.col("host"),
        "port": F.col("port").cast("int"),
        "ts": F.col("ts"),
    }
    return [(special[n] if n in special else typed_field(data, n)).alias(n) for n in EFFECTIVE_FIELDS]


def normalize_effective(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed effective reading: series name, envelope host/port/ts, 17 payload fields (no state, no alarms)."""
    return parsed.select(*(keep or []), *effective_columns())


def project_effective_detail(effective: DataFrame, zone: str = DEFAULT_ZONE,
                             keep: list[str] | None = None) -> DataFrame:
    """Detail row of an effective reading: 17 fields in snake_case, ts, dt and hh."""
    e = F.col
    return effective.select(
        *(keep or []),
        e("factoryNum").alias("factory_num"), e("equType").alias("equ_type"),
        e("equNum").alias("equ_num"), e("presetValue").alias("preset_value"), e("speed"),
        e("alreadyInjectTime").alias("already_inject_time"), e("remainTime").alias("remain_time"),
        e("alreadyInjectValue").alias("already_inject_value"), e("residual"),
        e("pressureValue").alias("pressure_value"), e("workSta").alias("work_sta"),
        e("drugName").alias("drug_name"), e("injectMode").alias("inject_mode"),
        e("deptName").alias("dept_name"), e("roomNo").alias("room_no"), e("bedNo").alias("bed_no"),
        e("ts"), local_day("ts", zone).alias("dt"), local_hour("ts", zone).alias("hh"))
