"""Column expressions shared by the jobs: time parts, bed key, text tests, JSON."""

from wardflow.functions.json import json_build, json_get
from wardflow.functions.location import (LOCATION_ID_SQL, location_id, register_location_function,
                                         string_hash32, trim_control)
from wardflow.functions.text import digit_at, is_blank, is_integer_text, not_blank, series_name
from wardflow.functions.time import (DEFAULT_ZONE, commit_of, epoch_millis, event_time, local_date,
                                     local_day, local_hour, local_hour_int, local_timestamp,
                                     processing_time, time_label, zone_offset_ms)

__all__ = [
    "json_build", "json_get", "LOCATION_ID_SQL", "location_id", "register_location_function",
    "string_hash32", "trim_control", "digit_at", "is_blank", "is_integer_text", "not_blank",
    "series_name", "DEFAULT_ZONE", "commit_of", "epoch_millis", "event_time", "local_date",
    "local_day", "local_hour", "local_hour_int", "local_timestamp", "processing_time", "time_label",
    "zone_offset_ms",
]
