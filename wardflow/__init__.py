"""wardflow: device telemetry and keyed-table processing on Apache Spark.

Raw JSON from infusion pumps and bedside monitors is landed, cleaned,
sessionised, decoded and joined to the patient in each bed.  The same
operators fold any keyed change table (latest row, partial update,
per-column aggregates), derive change feeds, and read past versions, in
batch or as Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "session"]
