-- Maximal runs of consecutive rows (by ts, per pump and alarm word) with a flag raised.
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
), ar AS (
  SELECT partition_id, msg_offset, broker_ts, data, json_extract_string(data, '$.factoryNum') AS factoryNum,
         coalesce(ts, 0) AS ts
  FROM msg WHERE is_object AND data IS NOT NULL AND json_extract_string(data, '$.factoryNum') IS NOT NULL
), words AS (
  SELECT ar.*, t.i AS alarmType, json_extract_string(data, '$.alarm' || t.i) AS alarmValue
  FROM ar CROSS JOIN (VALUES (1), (2), (3), (4)) t(i)
), kept AS (
  SELECT * FROM words WHERE alarmValue IS NOT NULL AND NOT regexp_full_match(alarmValue, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
), flags AS (
  SELECT factoryNum AS factory_num, json_extract_string(data, '$.injectMode') AS inject_mode,
         CAST(alarmType AS VARCHAR) AS alarm_type,
         CASE WHEN regexp_full_match(substr(alarmValue, 1, 1), '[0-9]') THEN CAST(substr(alarmValue, 1, 1) AS TINYINT) END AS alarm1, CASE WHEN regexp_full_match(substr(alarmValue, 2, 1), '[0-9]') THEN CAST(substr(alarmValue, 2, 1) AS TINYINT) END AS alarm2, CASE WHEN regexp_full_match(substr(alarmValue, 3, 1), '[0-9]') THEN CAST(substr(alarmValue, 3, 1) AS TINYINT) END AS alarm3, CASE WHEN regexp_full_match(substr(alarmValue, 4, 1), '[0-9]') THEN CAST(substr(alarmValue, 4, 1) AS TINYINT) END AS alarm4, CASE WHEN regexp_full_match(substr(alarmValue, 5, 1), '[0-9]') THEN CAST(substr(alarmValue, 5, 1) AS TINYINT) END AS alarm5, CASE WHEN regexp_full_match(substr(alarmValue, 6, 1), '[0-9]') THEN CAST(substr(alarmValue, 6, 1) AS TINYINT) END AS alarm6, CASE WHEN regexp_full_match(substr(alarmValue, 7, 1), '[0-9]') THEN CAST(substr(alarmValue, 7, 1) AS TINYINT) END AS alarm7, CASE WHEN regexp_full_match(substr(alarmValue, 8, 1), '[0-9]') THEN CAST(substr(alarmValue, 8, 1) AS TINYINT) END AS alarm8, CASE WHEN regexp_full_match(substr(alarmValue, 9, 1), '[0-9]') THEN CAST(substr(alarmValue, 9, 1) AS TINYINT) END AS alarm9, CASE WHEN regexp_full_match(substr(alarmValue, 10, 1), '[0-9]') THEN CAST(substr(alarmValue, 10, 1) AS TINYINT) END AS alarm10, CASE WHEN regexp_full_match(substr(alarmValue, 11, 1), '[0-9]') THEN CAST(substr(alarmValue, 11, 1) AS TINYINT) END AS alarm11, CASE WHEN regexp_full_match(substr(alarmValue, 12, 1), '[0-9]') THEN CAST(substr(alarmValue, 12, 1) AS TINYINT) END AS alarm12, CASE WHEN regexp_full_match(substr(alarmValue, 13, 1), '[0-9]') THEN CAST(substr(alarmValue, 13, 1) AS TINYINT) END AS alarm13, CASE WHEN regexp_full_match(substr(alarmValue, 14, 1), '[0-9]') THEN CAST(substr(alarmValue, 14, 1) AS TINYINT) END AS alarm14, CASE WHEN regexp_full_match(substr(alarmValue, 15, 1), '[0-9]') THEN CAST(substr(alarmValue, 15, 1) AS TINYINT) END AS alarm15, CASE WHEN regexp_full_match(substr(alarmValue, 16, 1), '[0-9]') THEN CAST(substr(alarmValue, 16, 1) AS TINYINT) END AS alarm16, CASE WHEN regexp_full_match(substr(alarmValue, 17, 1), '[0-9]') THEN CAST(substr(alarmValue, 17, 1) AS TINYINT) END AS alarm17, CASE WHEN regexp_full_match(substr(alarmValue, 18, 1), '[0-9]') THEN CAST(substr(alarmValue, 18, 1) AS TINYINT) END AS alarm18, CASE WHEN regexp_full_match(substr(alarmValue, 19, 1), '[0-9]') THEN CAST(substr(alarmValue, 19, 1) AS TINYINT) END AS alarm19, CASE WHEN regexp_full_match(substr(alarmValue, 20, 1), '[0-9]') THEN CAST(substr(alarmValue, 20, 1) AS TINYINT) END AS alarm20, CASE WHEN regexp_full_match(substr(alarmValue, 21, 1), '[0-9]') THEN CAST(substr(alarmValue, 21, 1) AS TINYINT) END AS alarm21, CASE WHEN regexp_full_match(substr(alarmValue, 22, 1), '[0-9]') THEN CAST(substr(alarmValue, 22, 1) AS TINYINT) END AS alarm22, CASE WHEN regexp_full_match(substr(alarmValue, 23, 1), '[0-9]') THEN CAST(substr(alarmValue, 23, 1) AS TINYINT) END AS alarm23, CASE WHEN regexp_full_match(substr(alarmValue, 24, 1), '[0-9]') THEN CAST(substr(alarmValue, 24, 1) AS TINYINT) END AS alarm24, CASE WHEN regexp_full_match(substr(alarmValue, 25, 1), '[0-9]') THEN CAST(substr(alarmValue, 25, 1) AS TINYINT) END AS alarm25, CASE WHEN regexp_full_match(substr(alarmValue, 26, 1), '[0-9]') THEN CAST(substr(alarmValue, 26, 1) AS TINYINT) END AS alarm26, CASE WHEN regexp_full_match(substr(alarmValue, 27, 1), '[0-9]') THEN CAST(substr(alarmValue, 27, 1) AS TINYINT) END AS alarm27, CASE WHEN regexp_full_match(substr(alarmValue, 28, 1), '[0-9]') THEN CAST(substr(alarmValue, 28, 1) AS TINYINT) END AS alarm28, CASE WHEN regexp_full_match(substr(alarmValue, 29, 1), '[0-9]') THEN CAST(substr(alarmValue, 29, 1) AS TINYINT) END AS alarm29, CASE WHEN regexp_full_match(substr(alarmValue, 30, 1), '[0-9]') THEN CAST(substr(alarmValue, 30, 1) AS TINYINT) END AS alarm30, CASE WHEN regexp_full_match(substr(alarmValue, 31, 1), '[0-9]') THEN CAST(substr(alarmValue, 31, 1) AS TINYINT) END AS alarm31, CASE WHEN regexp_full_match(substr(alarmValue, 32, 1), '[0-9]') THEN CAST(substr(alarmValue, 32, 1) AS TINYINT) END AS alarm32,
         json_extract_string(data, '$.deptName') AS dept_name, json_extract_string(data, '$.roomNo') AS room_no,
         json_extract_string(data, '$.bedNo') AS bed_no, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt, CAST(hour(epoch_ms(ts + 28800000)) AS VARCHAR) AS hh,
         row_number() OVER (PARTITION BY factoryNum, alarmType, ts ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn
  FROM kept
), dwd AS (SELECT * EXCLUDE (rn) FROM flags WHERE rn = 1), f AS (
  SELECT factory_num, alarm_type, ts, unnest(range(1, 33)) AS flag,
         unnest([alarm1, alarm2, alarm3, alarm4, alarm5, alarm6, alarm7, alarm8, alarm9, alarm10, alarm11, alarm12, alarm13, alarm14, alarm15, alarm16, alarm17, alarm18, alarm19, alarm20, alarm21, alarm22, alarm23, alarm24, alarm25, alarm26, alarm27, alarm28, alarm29, alarm30, alarm31, alarm32]) AS v FROM dwd
), g AS (
  SELECT *, row_number() OVER (PARTITION BY factory_num, alarm_type, flag ORDER BY ts)
          - row_number() OVER (PARTITION BY factory_num, alarm_type, flag, (v = 1) ORDER BY ts) AS island
  FROM f
)
SELECT factory_num, alarm_type, CAST(flag AS INTEGER) AS flag, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rows
FROM g WHERE v = 1 GROUP BY factory_num, alarm_type, flag, island
