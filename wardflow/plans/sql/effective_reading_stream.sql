-- Normalised readings of infusing pumps, one per message.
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
)
SELECT CASE WHEN factory_num IS NOT NULL THEN 'hp_' || replace(factory_num, '-', '_') END AS tableName,
       json_extract_string(j, '$.host') AS host,
       CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.port')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.port')) AS INTEGER) END AS port,
       factory_num AS factoryNum, equ_type AS equType, equ_num AS equNum, ts,
       preset_value AS presetValue, speed, already_inject_time AS alreadyInjectTime, remain_time AS remainTime,
       already_inject_value AS alreadyInjectValue, residual, pressure_value AS pressureValue,
       pressure_uint AS pressureUint, work_sta AS workSta, drug_name AS drugName, inject_mode AS injectMode,
       dept_name AS deptName, room_no AS roomNo, bed_no AS bedNo
FROM eff
