-- Keyed ODS pump rows: last arrival per (dt, hh, factory_num, ts).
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
), rows AS (
  SELECT json_extract_string(data, '$.factoryNum') AS factory_num, json_extract_string(data, '$.equType') AS equ_type, json_extract_string(data, '$.equNum') AS equ_num, json_extract_string(data, '$.workSta') AS work_sta, json_extract_string(data, '$.deptName') AS dept_name, json_extract_string(data, '$.roomNo') AS room_no, json_extract_string(data, '$.bedNo') AS bed_no, json_extract_string(data, '$.state') AS state, json_extract_string(data, '$.drugName') AS drug_name, json_extract_string(data, '$.injectMode') AS inject_mode, TRY_CAST(json_extract_string(data, '$.presetValue') AS FLOAT) AS preset_value, TRY_CAST(json_extract_string(data, '$.speed') AS FLOAT) AS speed, CASE WHEN regexp_full_match(trim(json_extract_string(data, '$.alreadyInjectTime')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(data, '$.alreadyInjectTime')) AS INTEGER) END AS already_inject_time, CASE WHEN regexp_full_match(trim(json_extract_string(data, '$.remainTime')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(data, '$.remainTime')) AS INTEGER) END AS remain_time, TRY_CAST(json_extract_string(data, '$.alreadyInjectValue') AS FLOAT) AS already_inject_value, TRY_CAST(json_extract_string(data, '$.residual') AS FLOAT) AS residual, json_extract_string(data, '$.alarm1') AS alarm1, json_extract_string(data, '$.alarm2') AS alarm2, json_extract_string(data, '$.alarm3') AS alarm3, json_extract_string(data, '$.alarm4') AS alarm4, TRY_CAST(json_extract_string(data, '$.pressureValue') AS FLOAT) AS pressure_value, json_extract_string(data, '$.pressureUint') AS pressure_uint, host, port, code, coalesce(header, MAP {}::MAP(VARCHAR, VARCHAR)) AS header, ts,
         strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt, CAST(hour(epoch_ms(ts + 28800000)) AS VARCHAR) AS hh, broker_ts, partition_id, msg_offset
  FROM env WHERE data IS NOT NULL AND coalesce(json_extract_string(data, '$.factoryNum'), '') <> '' AND ts IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY dt, hh, factory_num, ts ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn FROM rows)
SELECT factory_num, equ_type, equ_num, work_sta, dept_name, room_no, bed_no, state, drug_name, inject_mode, preset_value, speed, already_inject_time, remain_time, already_inject_value, residual, alarm1, alarm2, alarm3, alarm4, pressure_value, pressure_uint, host, port, code, header, ts, dt, hh FROM r WHERE rn = 1
