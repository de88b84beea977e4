-- Rise of every pump's running volume, per local day and drug; a fall starts again at zero.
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
), detail AS (SELECT * EXCLUDE (rn) FROM det WHERE rn = 1), rise AS (
  SELECT factory_num, dt, drug_name, already_inject_value::DOUBLE AS ml,
         lag(already_inject_value::DOUBLE) OVER (PARTITION BY factory_num ORDER BY ts) AS before
  FROM detail WHERE already_inject_value IS NOT NULL
)
SELECT dt, drug_name, sum(CASE WHEN before IS NULL THEN 0 WHEN ml < before THEN ml ELSE ml - before END) AS volume,
       count(DISTINCT factory_num) AS pumps
FROM rise GROUP BY dt, drug_name
