-- Alarm words of each usable message with the start of the pump's run.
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
), u AS (
  SELECT partition_id, msg_offset, broker_ts, value, data, json_extract_string(data, '$.factoryNum') AS factory_num,
         coalesce(ts, 0) AS ts
  FROM msg
  WHERE NOT regexp_full_match(value, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND is_object AND data IS NOT NULL
    AND json_extract_string(data, '$.factoryNum') IS NOT NULL
), l AS (
  SELECT u.*, lag(ts) OVER (PARTITION BY factory_num ORDER BY broker_ts, partition_id, msg_offset) AS prev_ts FROM u
), s AS (
  SELECT l.*, last_value(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 60000 THEN ts END IGNORE NULLS)
         OVER (PARTITION BY factory_num ORDER BY broker_ts, partition_id, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM l
), w AS (
  SELECT s.*, t.i AS alarmType, json_extract_string(data, '$.alarm' || t.i) AS alarmValue
  FROM s CROSS JOIN (VALUES (1), (2), (3), (4)) t(i)
)
SELECT factory_num AS factoryNum, strftime(epoch_ms(run_start + 28800000), '%Y%m%d%H%M%S') AS startDateTime,
       json_extract_string(data, '$.injectMode') AS injectMode, alarmType, alarmValue, ts AS alarmTs,
       json_extract_string(data, '$.deptName') AS deptName, json_extract_string(data, '$.roomNo') AS roomNo,
       json_extract_string(data, '$.bedNo') AS bedNo
FROM w WHERE alarmValue IS NOT NULL AND NOT regexp_full_match(alarmValue, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
