-- Per local day and department, the most pumps with a reading at most a minute old at one instant.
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
), eff AS (
  SELECT msg.*, json_extract_string(data, '$.factoryNum') AS factory_num, json_extract_string(data, '$.equType') AS equ_type, json_extract_string(data, '$.equNum') AS equ_num, json_extract_string(data, '$.workSta') AS work_sta, json_extract_string(data, '$.deptName') AS dept_name, json_extract_string(data, '$.roomNo') AS room_no, json_extract_string(data, '$.bedNo') AS bed_no, json_extract_string(data, '$.state') AS state, json_extract_string(data, '$.drugName') AS drug_name, json_extract_string(data, '$.injectMode') AS inject_mode, TRY_CAST(json_extract_string(data, '$.presetValue') AS FLOAT) AS preset_value, TRY_CAST(json_extract_string(data, '$.speed') AS FLOAT) AS speed, CASE WHEN regexp_full_match(trim(json_extract_string(data, '$.alreadyInjectTime')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(data, '$.alreadyInjectTime')) AS INTEGER) END AS already_inject_time, CASE WHEN regexp_full_match(trim(json_extract_string(data, '$.remainTime')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(data, '$.remainTime')) AS INTEGER) END AS remain_time, TRY_CAST(json_extract_string(data, '$.alreadyInjectValue') AS FLOAT) AS already_inject_value, TRY_CAST(json_extract_string(data, '$.residual') AS FLOAT) AS residual, json_extract_string(data, '$.alarm1') AS alarm1, json_extract_string(data, '$.alarm2') AS alarm2, json_extract_string(data, '$.alarm3') AS alarm3, json_extract_string(data, '$.alarm4') AS alarm4, TRY_CAST(json_extract_string(data, '$.pressureValue') AS FLOAT) AS pressure_value, json_extract_string(data, '$.pressureUint') AS pressure_uint
  FROM msg WHERE is_object AND json_extract_string(data, '$.state') = '0x02'
), det AS (
  SELECT factory_num, equ_type, equ_num, preset_value, speed, already_inject_time, remain_time, already_inject_value, residual, pressure_value, work_sta, drug_name, inject_mode, dept_name, room_no, bed_no, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt, CAST(hour(epoch_ms(ts + 28800000)) AS VARCHAR) AS hh,
         row_number() OVER (PARTITION BY strftime(epoch_ms(ts + 28800000), '%Y-%m-%d'), CAST(hour(epoch_ms(ts + 28800000)) AS VARCHAR), factory_num, ts ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn
  FROM eff WHERE factory_num IS NOT NULL AND ts IS NOT NULL
), detail AS (SELECT * EXCLUDE (rn) FROM det WHERE rn = 1), r AS (
  SELECT *, CASE WHEN dept_name IS NULL OR room_no IS NULL OR bed_no IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM detail
), s AS (
  SELECT factory_num, ts, regexp_replace(dept_name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS dept_name,
         least(ts + 60000, coalesce(lead(ts) OVER (PARTITION BY factory_num ORDER BY ts) - 1, ts + 60000)) AS until
  FROM detail
), d AS (
  SELECT factory_num, dept_name, unnest(range((ts + 28800000) // 86400000, (until + 28800000) // 86400000 + 1)) AS day, ts, until FROM s
), c AS (
  SELECT factory_num, dept_name, day, greatest(ts, day * 86400000 - 28800000) AS low, least(until, (day + 1) * 86400000 - 28800001) AS high FROM d
), ev AS (
  SELECT day, dept_name, low AS instant, 1 AS step FROM c UNION ALL SELECT day, dept_name, high + 1, -1 FROM c
), g AS (SELECT day, dept_name, instant, sum(step) AS step FROM ev GROUP BY ALL
), n AS (SELECT *, sum(step) OVER (PARTITION BY day, dept_name ORDER BY instant) AS in_use FROM g
), t AS (SELECT day, dept_name, in_use, instant, row_number() OVER (PARTITION BY day, dept_name ORDER BY in_use DESC, instant) AS rn FROM n
), u AS (SELECT day, dept_name, count(DISTINCT factory_num) AS pumps FROM c GROUP BY ALL)
SELECT strftime(epoch_ms(t.day * 86400000), '%Y-%m-%d') AS dt, t.dept_name, u.pumps, CAST(in_use AS BIGINT) AS peak_pumps, instant AS peak_ts
FROM t JOIN u ON u.day = t.day AND u.dept_name IS NOT DISTINCT FROM t.dept_name WHERE rn = 1
