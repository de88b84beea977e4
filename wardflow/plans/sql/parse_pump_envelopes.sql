-- Typed envelope rows of messages that are JSON objects, with their event time.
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
), env AS (
  SELECT msg.*, json_extract_string(j, '$.host') AS host, json_extract_string(j, '$.ip') AS ip,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.port')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.port')) AS BIGINT) END AS port, CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.code')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.code')) AS BIGINT) END AS code,
         CASE WHEN json_type(j, '$.header') = 'OBJECT' THEN CAST(json_extract(j, '$.header') AS MAP(VARCHAR, VARCHAR)) END AS header,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.startWindow')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.startWindow')) AS BIGINT) END AS start_window,
         CAST(data AS MAP(VARCHAR, VARCHAR)) AS dmap
  FROM msg WHERE is_object
)
SELECT partition_id, msg_offset, host, ip, port, code, header, start_window, dmap AS data, ts,
       CASE WHEN ts IS NOT NULL THEN make_timestamp(ts * 1000) END AS event_time
FROM env
