-- Stretches of readings above the upper quartile of their drug by more than 1.5 quartile distances.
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
), o AS (
  SELECT DISTINCT inpati_id, advice_num, ts, CASE WHEN depart_code IS NULL OR inpward_room IS NULL OR inpward_bedno IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM inpatient_orders
), seen AS (
  SELECT r.*, o.inpati_id, row_number() OVER (PARTITION BY r.factory_num, r.ts ORDER BY o.ts DESC NULLS LAST, o.advice_num DESC NULLS LAST, o.inpati_id DESC NULLS LAST) AS rn
  FROM r LEFT JOIN o ON o.location_id = r.location_id AND o.ts <= r.ts
), q AS (SELECT * EXCLUDE (rn) FROM seen WHERE rn = 1), a AS (
  SELECT * FROM q WHERE drug_name IS NOT NULL AND speed IS NOT NULL
), l AS (
  SELECT drug_name, quantile_disc(speed, 0.75)::DOUBLE + 1.5 * (quantile_disc(speed, 0.75)::DOUBLE - quantile_disc(speed, 0.25)::DOUBLE) AS rate_limit FROM a GROUP BY drug_name
), h AS (
  SELECT a.*, rate_limit, speed::DOUBLE > rate_limit AS high, lag(ts) OVER w AS p_ts, lag(a.drug_name) OVER w AS p_drug, lag(speed::DOUBLE > rate_limit) OVER w AS p_high
  FROM a JOIN l USING (drug_name) WINDOW w AS (PARTITION BY factory_num ORDER BY ts)
), n AS (
  SELECT *, sum(CASE WHEN high AND NOT coalesce(p_high AND p_drug = drug_name AND ts - p_ts <= 60000, false) THEN 1 ELSE 0 END) OVER (PARTITION BY factory_num ORDER BY ts) AS stretch FROM h
)
SELECT factory_num, min(ts) AS start_ts, max(ts) AS end_ts, any_value(drug_name) AS drug_name, count(*) AS readings,
       max(speed) AS max_speed, any_value(rate_limit) AS rate_limit, arg_min_null(inpati_id, ts) AS inpati_id
FROM n WHERE high GROUP BY factory_num, stretch
