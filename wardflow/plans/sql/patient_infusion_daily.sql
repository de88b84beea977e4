-- Per patient stay, local day and drug: enriched readings, time range and largest volume.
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
), detail AS (SELECT * EXCLUDE (rn) FROM det WHERE rn = 1), o AS (
  SELECT *, CASE WHEN depart_code IS NULL OR inpward_room IS NULL OR inpward_bedno IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM inpatient_orders
), dimr AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY ts DESC, advice_num DESC NULLS LAST,
         inpati_id DESC NULLS LAST, p_name DESC NULLS LAST, sex_name DESC NULLS LAST, birthday DESC NULLS LAST, advice_num DESC NULLS LAST, reviewer_name DESC NULLS LAST, depart_code DESC NULLS LAST, depart_name DESC NULLS LAST, inpward_room DESC NULLS LAST, inpward_bedno DESC NULLS LAST, create_time DESC NULLS LAST, update_time DESC NULLS LAST) AS rn
  FROM o WHERE location_id IS NOT NULL
), dim AS (SELECT location_id, inpati_id, p_name, sex_name, birthday, advice_num, reviewer_name, depart_code, depart_name, inpward_room, inpward_bedno, create_time, update_time FROM dimr WHERE rn = 1),
dws AS (
  SELECT x.location_id, x.factory_num, x.equ_type, x.equ_num, x.preset_value, x.speed, x.already_inject_time, x.remain_time, x.already_inject_value, x.residual, x.pressure_value, x.work_sta, x.drug_name, x.inject_mode, x.dept_name, x.room_no, x.bed_no, x.ts, x.dt, x.hh, dim.inpati_id, dim.p_name, dim.sex_name, dim.birthday, dim.advice_num, dim.reviewer_name, dim.depart_code, dim.depart_name, dim.inpward_room, dim.inpward_bedno, dim.create_time, dim.update_time
  FROM (SELECT detail.*, CASE WHEN dept_name IS NULL OR room_no IS NULL OR bed_no IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM detail) x
  JOIN dim ON dim.location_id = x.location_id
)
SELECT inpati_id, dt, drug_name, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       max(already_inject_value) AS max_inject_value
FROM dws GROUP BY inpati_id, dt, drug_name
