"""JSON access and serialisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_get(m, key: str, dtype: str = "string", default=None) -> Column:
    """Typed access to one entry of a parsed JSON object held as a string map.

    A missing key, a JSON null or text that does not convert gives ``default``.
    """
    m = F.col(m) if isinstance(m, str) else m
    v = m.getItem(key)
    if dtype != "string":
        v = v.try_cast(dtype)
    return v if default is None else F.coalesce(v, F.lit(default))


def json_build(*cols, keep_nulls: bool = False) -> Column:
    """Serialise columns as one JSON object; null fields are omitted unless ``keep_nulls``."""
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), opts)
