"""Bedside monitor fragments and assembled vitals rows.

A monitor reading (device, time) arrives in one to four fragments, each with
some vitals filled.  The vitals row takes, per column, the value of the
latest-arriving fragment where that column is not null; a null never erases,
while any non-null text (``--``, empty, padded) does overwrite.  Values stay
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.time import DEFAULT_ZONE, local_day
from wardflow.operators.merge import merge_partial_update
from wardflow.sources.topics import arrival_order

# Fragment fields on the wire and their stored names.
VITALS_FIELDS = [("startDate", "start_date"), ("equId", "equ_id"), ("deptName", "dept_name"),
                 ("roomNo", "room_no"), ("bedNo", "bed_no"), ("HR", "hr"), ("PVCs", "pvcs"),
                 ("RR", "rr"), ("SpO2", "spo2"), ("PR", "pr")]
VITALS_COLUMNS = [s for _, s in VITALS_FIELDS] + ["ts", "dt"]
VITALS_KEY = ["dt", "equ_id", "ts"]
VITAL_SIGNS = ["hr", "pvcs", "rr", "spo2", "pr"]


def project_vitals(fragments: DataFrame, zone: str = DEFAULT_ZONE,
                   keep: list[str] | None = None) -> DataFrame:
    """Rename a fragment to stored names and add its local day ``dt``."""
    keep = keep or []
    return fragments.select(*keep, *[F.col(w).alias(s) for w, s in VITALS_FIELDS],
                            F.col("ts"), local_day("ts", zone).alias("dt"))


def vitals_rows(fragments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Fragments with device and time, renamed, with their arrival columns kept."""
    arr = ["broker_ts", "partition_id", "msg_offset"]
    return project_vitals(fragments.filter(F.col("equId").isNotNull() & F.col("ts").isNotNull()),
                          zone, keep=arr)


def assemble_vitals(fragments: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One vitals row per (dt, equ_id, ts): each column its latest non-null value by arrival."""
    rows = vitals_rows(fragments, zone)
    return merge_partial_update(rows, VITALS_KEY, arrival_order(), VITALS_COLUMNS)


def is_numeric_text(c) -> F.Column:
    """True when the text, trimmed of white space, is one or more ASCII digits."""
    return F.coalesce(F.col(c).rlike(r"^\p{IsWhite_Space}*[0-9]+\p{IsWhite_Space}*$"), F.lit(False))
