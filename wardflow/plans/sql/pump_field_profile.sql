-- Per payload field and ts: present, JSON null, blank text, and values that do not convert.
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
), base AS (SELECT * FROM msg WHERE is_object AND data IS NOT NULL)
SELECT 'factoryNum' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.factoryNum'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.factoryNum'), FALSE) AND json_type(data, '$.factoryNum') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.factoryNum'), FALSE) AND (json_type(data, '$.factoryNum') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.factoryNum'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.factoryNum'), FALSE) AND NOT (json_type(data, '$.factoryNum') = 'NULL') AND NOT (json_type(data, '$.factoryNum') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.factoryNum'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'equType' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equType'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equType'), FALSE) AND json_type(data, '$.equType') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equType'), FALSE) AND (json_type(data, '$.equType') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.equType'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equType'), FALSE) AND NOT (json_type(data, '$.equType') = 'NULL') AND NOT (json_type(data, '$.equType') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.equType'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'equNum' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equNum'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equNum'), FALSE) AND json_type(data, '$.equNum') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equNum'), FALSE) AND (json_type(data, '$.equNum') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.equNum'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.equNum'), FALSE) AND NOT (json_type(data, '$.equNum') = 'NULL') AND NOT (json_type(data, '$.equNum') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.equNum'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'workSta' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.workSta'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.workSta'), FALSE) AND json_type(data, '$.workSta') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.workSta'), FALSE) AND (json_type(data, '$.workSta') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.workSta'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.workSta'), FALSE) AND NOT (json_type(data, '$.workSta') = 'NULL') AND NOT (json_type(data, '$.workSta') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.workSta'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'deptName' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.deptName'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.deptName'), FALSE) AND json_type(data, '$.deptName') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.deptName'), FALSE) AND (json_type(data, '$.deptName') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.deptName'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.deptName'), FALSE) AND NOT (json_type(data, '$.deptName') = 'NULL') AND NOT (json_type(data, '$.deptName') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.deptName'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'roomNo' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.roomNo'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.roomNo'), FALSE) AND json_type(data, '$.roomNo') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.roomNo'), FALSE) AND (json_type(data, '$.roomNo') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.roomNo'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.roomNo'), FALSE) AND NOT (json_type(data, '$.roomNo') = 'NULL') AND NOT (json_type(data, '$.roomNo') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.roomNo'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'bedNo' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.bedNo'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.bedNo'), FALSE) AND json_type(data, '$.bedNo') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.bedNo'), FALSE) AND (json_type(data, '$.bedNo') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.bedNo'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.bedNo'), FALSE) AND NOT (json_type(data, '$.bedNo') = 'NULL') AND NOT (json_type(data, '$.bedNo') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.bedNo'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'state' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.state'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.state'), FALSE) AND json_type(data, '$.state') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.state'), FALSE) AND (json_type(data, '$.state') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.state'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.state'), FALSE) AND NOT (json_type(data, '$.state') = 'NULL') AND NOT (json_type(data, '$.state') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.state'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'drugName' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.drugName'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.drugName'), FALSE) AND json_type(data, '$.drugName') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.drugName'), FALSE) AND (json_type(data, '$.drugName') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.drugName'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.drugName'), FALSE) AND NOT (json_type(data, '$.drugName') = 'NULL') AND NOT (json_type(data, '$.drugName') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.drugName'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'injectMode' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.injectMode'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.injectMode'), FALSE) AND json_type(data, '$.injectMode') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.injectMode'), FALSE) AND (json_type(data, '$.injectMode') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.injectMode'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.injectMode'), FALSE) AND NOT (json_type(data, '$.injectMode') = 'NULL') AND NOT (json_type(data, '$.injectMode') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.injectMode'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'presetValue' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.presetValue'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.presetValue'), FALSE) AND json_type(data, '$.presetValue') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.presetValue'), FALSE) AND (json_type(data, '$.presetValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.presetValue'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.presetValue'), FALSE) AND NOT (json_type(data, '$.presetValue') = 'NULL') AND NOT (json_type(data, '$.presetValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.presetValue'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (TRY_CAST(json_extract_string(data, '$.presetValue') AS FLOAT) IS NULL)) AS bad FROM base
UNION ALL SELECT 'speed' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.speed'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.speed'), FALSE) AND json_type(data, '$.speed') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.speed'), FALSE) AND (json_type(data, '$.speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.speed'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.speed'), FALSE) AND NOT (json_type(data, '$.speed') = 'NULL') AND NOT (json_type(data, '$.speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.speed'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (TRY_CAST(json_extract_string(data, '$.speed') AS FLOAT) IS NULL)) AS bad FROM base
UNION ALL SELECT 'alreadyInjectTime' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectTime'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectTime'), FALSE) AND json_type(data, '$.alreadyInjectTime') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectTime'), FALSE) AND (json_type(data, '$.alreadyInjectTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alreadyInjectTime'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectTime'), FALSE) AND NOT (json_type(data, '$.alreadyInjectTime') = 'NULL') AND NOT (json_type(data, '$.alreadyInjectTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alreadyInjectTime'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (CASE WHEN regexp_full_match(trim(json_extract_string(data, '$.alreadyInjectTime')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(data, '$.alreadyInjectTime')) AS INTEGER) END IS NULL)) AS bad FROM base
UNION ALL SELECT 'remainTime' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.remainTime'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.remainTime'), FALSE) AND json_type(data, '$.remainTime') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.remainTime'), FALSE) AND (json_type(data, '$.remainTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.remainTime'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.remainTime'), FALSE) AND NOT (json_type(data, '$.remainTime') = 'NULL') AND NOT (json_type(data, '$.remainTime') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.remainTime'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (CASE WHEN regexp_full_match(trim(json_extract_string(data, '$.remainTime')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(data, '$.remainTime')) AS INTEGER) END IS NULL)) AS bad FROM base
UNION ALL SELECT 'alreadyInjectValue' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectValue'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectValue'), FALSE) AND json_type(data, '$.alreadyInjectValue') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectValue'), FALSE) AND (json_type(data, '$.alreadyInjectValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alreadyInjectValue'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alreadyInjectValue'), FALSE) AND NOT (json_type(data, '$.alreadyInjectValue') = 'NULL') AND NOT (json_type(data, '$.alreadyInjectValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alreadyInjectValue'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (TRY_CAST(json_extract_string(data, '$.alreadyInjectValue') AS FLOAT) IS NULL)) AS bad FROM base
UNION ALL SELECT 'residual' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.residual'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.residual'), FALSE) AND json_type(data, '$.residual') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.residual'), FALSE) AND (json_type(data, '$.residual') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.residual'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.residual'), FALSE) AND NOT (json_type(data, '$.residual') = 'NULL') AND NOT (json_type(data, '$.residual') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.residual'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (TRY_CAST(json_extract_string(data, '$.residual') AS FLOAT) IS NULL)) AS bad FROM base
UNION ALL SELECT 'alarm1' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm1'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm1'), FALSE) AND json_type(data, '$.alarm1') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm1'), FALSE) AND (json_type(data, '$.alarm1') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm1'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm1'), FALSE) AND NOT (json_type(data, '$.alarm1') = 'NULL') AND NOT (json_type(data, '$.alarm1') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm1'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'alarm2' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm2'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm2'), FALSE) AND json_type(data, '$.alarm2') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm2'), FALSE) AND (json_type(data, '$.alarm2') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm2'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm2'), FALSE) AND NOT (json_type(data, '$.alarm2') = 'NULL') AND NOT (json_type(data, '$.alarm2') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm2'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'alarm3' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm3'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm3'), FALSE) AND json_type(data, '$.alarm3') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm3'), FALSE) AND (json_type(data, '$.alarm3') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm3'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm3'), FALSE) AND NOT (json_type(data, '$.alarm3') = 'NULL') AND NOT (json_type(data, '$.alarm3') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm3'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'alarm4' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm4'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm4'), FALSE) AND json_type(data, '$.alarm4') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm4'), FALSE) AND (json_type(data, '$.alarm4') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm4'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.alarm4'), FALSE) AND NOT (json_type(data, '$.alarm4') = 'NULL') AND NOT (json_type(data, '$.alarm4') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.alarm4'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'pressureValue' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureValue'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureValue'), FALSE) AND json_type(data, '$.pressureValue') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureValue'), FALSE) AND (json_type(data, '$.pressureValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.pressureValue'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureValue'), FALSE) AND NOT (json_type(data, '$.pressureValue') = 'NULL') AND NOT (json_type(data, '$.pressureValue') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.pressureValue'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (TRY_CAST(json_extract_string(data, '$.pressureValue') AS FLOAT) IS NULL)) AS bad FROM base
UNION ALL SELECT 'pressureUint' AS field, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureUint'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureUint'), FALSE) AND json_type(data, '$.pressureUint') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureUint'), FALSE) AND (json_type(data, '$.pressureUint') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.pressureUint'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(data, '$.pressureUint'), FALSE) AND NOT (json_type(data, '$.pressureUint') = 'NULL') AND NOT (json_type(data, '$.pressureUint') = 'VARCHAR' AND regexp_full_match(json_extract_string(data, '$.pressureUint'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND FALSE) AS bad FROM base
UNION ALL SELECT 'ts' AS field, count(*) FILTER (WHERE coalesce(json_exists(j, '$.ts'), FALSE)) AS present, count(*) FILTER (WHERE coalesce(json_exists(j, '$.ts'), FALSE) AND json_type(j, '$.ts') = 'NULL') AS nulls, count(*) FILTER (WHERE coalesce(json_exists(j, '$.ts'), FALSE) AND (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) AS blanks, count(*) FILTER (WHERE coalesce(json_exists(j, '$.ts'), FALSE) AND NOT (json_type(j, '$.ts') = 'NULL') AND NOT (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ts'), '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AND (CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.ts')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.ts')) AS BIGINT) END IS NULL)) AS bad FROM base
