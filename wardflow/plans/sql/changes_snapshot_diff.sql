-- Net change of the daily state between the middle and the last commit.
WITH f AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, factoryNum AS factory_num, equType AS equ_type, equNum AS equ_num, workSta AS work_sta, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, state AS state, drugName AS drug_name, injectMode AS inject_mode, presetValue AS preset_value, speed AS speed, alreadyInjectTime AS already_inject_time, remainTime AS remain_time, alreadyInjectValue AS already_inject_value, residual AS residual, alarm1 AS alarm1, alarm2 AS alarm2, alarm3 AS alarm3, alarm4 AS alarm4, pressureValue AS pressure_value, pressureUint AS pressure_uint, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt,
         epoch_ms(broker_ts) // 60000 AS commit_id
  FROM pump_frames WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
), nums AS (
  SELECT commit_id, row_number() OVER (ORDER BY commit_id) AS no, count(*) OVER () AS n
  FROM (SELECT DISTINCT commit_id FROM f)
), mid AS (SELECT commit_id AS c FROM nums WHERE no = greatest(1, floor(n * 0.5))),
last AS (SELECT commit_id AS c FROM nums WHERE no = n), sa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY dt, factory_num ORDER BY ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn
    FROM f WHERE commit_id <= (SELECT c FROM mid)) WHERE rn = 1
), sb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY dt, factory_num ORDER BY ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn
    FROM f WHERE commit_id <= (SELECT c FROM last)) WHERE rn = 1
),
j AS (
  SELECT sa.factory_num AS a_factory_num, sa.equ_type AS a_equ_type, sa.equ_num AS a_equ_num, sa.work_sta AS a_work_sta, sa.dept_name AS a_dept_name, sa.room_no AS a_room_no, sa.bed_no AS a_bed_no, sa.state AS a_state, sa.drug_name AS a_drug_name, sa.inject_mode AS a_inject_mode, sa.preset_value AS a_preset_value, sa.speed AS a_speed, sa.already_inject_time AS a_already_inject_time, sa.remain_time AS a_remain_time, sa.already_inject_value AS a_already_inject_value, sa.residual AS a_residual, sa.alarm1 AS a_alarm1, sa.alarm2 AS a_alarm2, sa.alarm3 AS a_alarm3, sa.alarm4 AS a_alarm4, sa.pressure_value AS a_pressure_value, sa.pressure_uint AS a_pressure_uint, sa.ts AS a_ts, sa.dt AS a_dt, sb.factory_num AS b_factory_num, sb.equ_type AS b_equ_type, sb.equ_num AS b_equ_num, sb.work_sta AS b_work_sta, sb.dept_name AS b_dept_name, sb.room_no AS b_room_no, sb.bed_no AS b_bed_no, sb.state AS b_state, sb.drug_name AS b_drug_name, sb.inject_mode AS b_inject_mode, sb.preset_value AS b_preset_value, sb.speed AS b_speed, sb.already_inject_time AS b_already_inject_time, sb.remain_time AS b_remain_time, sb.already_inject_value AS b_already_inject_value, sb.residual AS b_residual, sb.alarm1 AS b_alarm1, sb.alarm2 AS b_alarm2, sb.alarm3 AS b_alarm3, sb.alarm4 AS b_alarm4, sb.pressure_value AS b_pressure_value, sb.pressure_uint AS b_pressure_uint, sb.ts AS b_ts, sb.dt AS b_dt,
         sa.factory_num IS NOT NULL AS has_a, sb.factory_num IS NOT NULL AS has_b
  FROM sa FULL OUTER JOIN sb ON sa.dt = sb.dt AND sa.factory_num = sb.factory_num
)
SELECT '+I' AS row_kind, b_factory_num, b_equ_type, b_equ_num, b_work_sta, b_dept_name, b_room_no, b_bed_no, b_state, b_drug_name, b_inject_mode, b_preset_value, b_speed, b_already_inject_time, b_remain_time, b_already_inject_value, b_residual, b_alarm1, b_alarm2, b_alarm3, b_alarm4, b_pressure_value, b_pressure_uint, b_ts, b_dt FROM j WHERE NOT has_a
UNION ALL SELECT '-D', a_factory_num, a_equ_type, a_equ_num, a_work_sta, a_dept_name, a_room_no, a_bed_no, a_state, a_drug_name, a_inject_mode, a_preset_value, a_speed, a_already_inject_time, a_remain_time, a_already_inject_value, a_residual, a_alarm1, a_alarm2, a_alarm3, a_alarm4, a_pressure_value, a_pressure_uint, a_ts, a_dt FROM j WHERE NOT has_b
UNION ALL SELECT '-U', a_factory_num, a_equ_type, a_equ_num, a_work_sta, a_dept_name, a_room_no, a_bed_no, a_state, a_drug_name, a_inject_mode, a_preset_value, a_speed, a_already_inject_time, a_remain_time, a_already_inject_value, a_residual, a_alarm1, a_alarm2, a_alarm3, a_alarm4, a_pressure_value, a_pressure_uint, a_ts, a_dt FROM j
  WHERE has_a AND has_b AND (a_factory_num IS DISTINCT FROM b_factory_num OR a_equ_type IS DISTINCT FROM b_equ_type OR a_equ_num IS DISTINCT FROM b_equ_num OR a_work_sta IS DISTINCT FROM b_work_sta OR a_dept_name IS DISTINCT FROM b_dept_name OR a_room_no IS DISTINCT FROM b_room_no OR a_bed_no IS DISTINCT FROM b_bed_no OR a_state IS DISTINCT FROM b_state OR a_drug_name IS DISTINCT FROM b_drug_name OR a_inject_mode IS DISTINCT FROM b_inject_mode OR a_preset_value IS DISTINCT FROM b_preset_value OR a_speed IS DISTINCT FROM b_speed OR a_already_inject_time IS DISTINCT FROM b_already_inject_time OR a_remain_time IS DISTINCT FROM b_remain_time OR a_already_inject_value IS DISTINCT FROM b_already_inject_value OR a_residual IS DISTINCT FROM b_residual OR a_alarm1 IS DISTINCT FROM b_alarm1 OR a_alarm2 IS DISTINCT FROM b_alarm2 OR a_alarm3 IS DISTINCT FROM b_alarm3 OR a_alarm4 IS DISTINCT FROM b_alarm4 OR a_pressure_value IS DISTINCT FROM b_pressure_value OR a_pressure_uint IS DISTINCT FROM b_pressure_uint OR a_ts IS DISTINCT FROM b_ts OR a_dt IS DISTINCT FROM b_dt)
UNION ALL SELECT '+U', b_factory_num, b_equ_type, b_equ_num, b_work_sta, b_dept_name, b_room_no, b_bed_no, b_state, b_drug_name, b_inject_mode, b_preset_value, b_speed, b_already_inject_time, b_remain_time, b_already_inject_value, b_residual, b_alarm1, b_alarm2, b_alarm3, b_alarm4, b_pressure_value, b_pressure_uint, b_ts, b_dt FROM j
  WHERE has_a AND has_b AND (a_factory_num IS DISTINCT FROM b_factory_num OR a_equ_type IS DISTINCT FROM b_equ_type OR a_equ_num IS DISTINCT FROM b_equ_num OR a_work_sta IS DISTINCT FROM b_work_sta OR a_dept_name IS DISTINCT FROM b_dept_name OR a_room_no IS DISTINCT FROM b_room_no OR a_bed_no IS DISTINCT FROM b_bed_no OR a_state IS DISTINCT FROM b_state OR a_drug_name IS DISTINCT FROM b_drug_name OR a_inject_mode IS DISTINCT FROM b_inject_mode OR a_preset_value IS DISTINCT FROM b_preset_value OR a_speed IS DISTINCT FROM b_speed OR a_already_inject_time IS DISTINCT FROM b_already_inject_time OR a_remain_time IS DISTINCT FROM b_remain_time OR a_already_inject_value IS DISTINCT FROM b_already_inject_value OR a_residual IS DISTINCT FROM b_residual OR a_alarm1 IS DISTINCT FROM b_alarm1 OR a_alarm2 IS DISTINCT FROM b_alarm2 OR a_alarm3 IS DISTINCT FROM b_alarm3 OR a_alarm4 IS DISTINCT FROM b_alarm4 OR a_pressure_value IS DISTINCT FROM b_pressure_value OR a_pressure_uint IS DISTINCT FROM b_pressure_uint OR a_ts IS DISTINCT FROM b_ts OR a_dt IS DISTINCT FROM b_dt)
