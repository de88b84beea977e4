-- Per drug, readings and mean vital signs from the monitor in the same bed, at most two minutes old.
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
), fr AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, startDate AS start_date, equId AS equ_id, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, HR AS hr, PVCs AS pvcs, RR AS rr, SpO2 AS spo2, PR AS pr, ts,
         strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt
  FROM monitor_fragments WHERE equId IS NOT NULL AND ts IS NOT NULL
), v AS (
  SELECT arg_max(start_date, (broker_ts, partition_id, msg_offset)) FILTER (WHERE start_date IS NOT NULL) AS start_date, arg_max(dept_name, (broker_ts, partition_id, msg_offset)) FILTER (WHERE dept_name IS NOT NULL) AS dept_name, arg_max(room_no, (broker_ts, partition_id, msg_offset)) FILTER (WHERE room_no IS NOT NULL) AS room_no, arg_max(bed_no, (broker_ts, partition_id, msg_offset)) FILTER (WHERE bed_no IS NOT NULL) AS bed_no, arg_max(hr, (broker_ts, partition_id, msg_offset)) FILTER (WHERE hr IS NOT NULL) AS hr, arg_max(pvcs, (broker_ts, partition_id, msg_offset)) FILTER (WHERE pvcs IS NOT NULL) AS pvcs, arg_max(rr, (broker_ts, partition_id, msg_offset)) FILTER (WHERE rr IS NOT NULL) AS rr, arg_max(spo2, (broker_ts, partition_id, msg_offset)) FILTER (WHERE spo2 IS NOT NULL) AS spo2, arg_max(pr, (broker_ts, partition_id, msg_offset)) FILTER (WHERE pr IS NOT NULL) AS pr,
         equ_id, ts, dt
  FROM fr GROUP BY dt, equ_id, ts
), vl AS (
  SELECT *, CASE WHEN dept_name IS NULL OR room_no IS NULL OR bed_no IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM v
), j AS (
  SELECT r.factory_num, r.ts, r.drug_name, vl.equ_id, vl.hr, vl.rr, vl.spo2,
         row_number() OVER (PARTITION BY r.factory_num, r.ts ORDER BY vl.ts DESC NULLS LAST, vl.equ_id DESC NULLS LAST) AS rn
  FROM r LEFT JOIN vl ON vl.location_id = r.location_id AND vl.ts <= r.ts AND r.ts - vl.ts <= 120000
)
SELECT drug_name, count(*) AS readings, count(equ_id) AS with_vitals,
       avg(TRY_CAST(trim(hr, E' \t\n\r') AS DOUBLE)) FILTER (WHERE regexp_full_match(hr, '\s*[0-9]+\s*')) AS avg_hr,
       avg(TRY_CAST(trim(rr, E' \t\n\r') AS DOUBLE)) FILTER (WHERE regexp_full_match(rr, '\s*[0-9]+\s*')) AS avg_rr,
       avg(TRY_CAST(trim(spo2, E' \t\n\r') AS DOUBLE)) FILTER (WHERE regexp_full_match(spo2, '\s*[0-9]+\s*')) AS avg_spo2
FROM j WHERE rn = 1 GROUP BY drug_name
