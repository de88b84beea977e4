-- Every message line with the local day and two-digit hour of its own event time (0 when unusable).
WITH m AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, msg_key, value FROM pump_messages
), p AS (
  SELECT m.*, CASE WHEN json_valid(value) THEN value::JSON END AS j0 FROM m
), e AS (
  SELECT p.*, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p
), msg AS (
  SELECT e.*, j IS NOT NULL AS is_object,
         CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS data,
         json_extract_string(j, '$.ts') AS ts_text,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.ts')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.ts')) AS BIGINT) END AS ts
  FROM e
), t AS (SELECT value, coalesce(ts, 0) AS et FROM msg WHERE value IS NOT NULL)
SELECT strftime(epoch_ms(et + 28800000), '%Y%m%d') AS day, strftime(epoch_ms(et + 28800000), '%H') AS hour,
       value AS line FROM t
