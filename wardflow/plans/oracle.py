"""Reference SQL (DuckDB dialect) stating the result of queries expressible as plain SQL.

Each statement lives in ``sql/<query>.sql`` beside the plans and reads the
landed tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    out = {}
    folder = resources.files("wardflow.plans").joinpath("sql")
    if not folder.is_dir():
        return out
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
