-- Per commit and touched key: +I for a new key, -U/+U when the state after the commit differs.
WITH f AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, factoryNum AS factory_num, equType AS equ_type, equNum AS equ_num, workSta AS work_sta, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, state AS state, drugName AS drug_name, injectMode AS inject_mode, presetValue AS preset_value, speed AS speed, alreadyInjectTime AS already_inject_time, remainTime AS remain_time, alreadyInjectValue AS already_inject_value, residual AS residual, alarm1 AS alarm1, alarm2 AS alarm2, alarm3 AS alarm3, alarm4 AS alarm4, pressureValue AS pressure_value, pressureUint AS pressure_uint, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt,
         epoch_ms(broker_ts) // 60000 AS commit_id
  FROM pump_frames WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
), touched AS (
  SELECT DISTINCT dt, factory_num, commit_id FROM f
), after AS (
  SELECT t.commit_id AS c, f.*, row_number() OVER (PARTITION BY t.dt, t.factory_num, t.commit_id
         ORDER BY f.ts DESC, f.broker_ts DESC, f.partition_id DESC, f.msg_offset DESC) AS rn
  FROM touched t JOIN f ON f.dt = t.dt AND f.factory_num = t.factory_num AND f.commit_id <= t.commit_id
), before AS (
  SELECT t.commit_id AS c, f.*, row_number() OVER (PARTITION BY t.dt, t.factory_num, t.commit_id
         ORDER BY f.ts DESC, f.broker_ts DESC, f.partition_id DESC, f.msg_offset DESC) AS rn
  FROM touched t JOIN f ON f.dt = t.dt AND f.factory_num = t.factory_num AND f.commit_id < t.commit_id
), pairs AS (
  SELECT a.c AS commit_id, b.c AS bc, b.factory_num AS b_factory_num, b.equ_type AS b_equ_type, b.equ_num AS b_equ_num, b.work_sta AS b_work_sta, b.dept_name AS b_dept_name, b.room_no AS b_room_no, b.bed_no AS b_bed_no, b.state AS b_state, b.drug_name AS b_drug_name, b.inject_mode AS b_inject_mode, b.preset_value AS b_preset_value, b.speed AS b_speed, b.already_inject_time AS b_already_inject_time, b.remain_time AS b_remain_time, b.already_inject_value AS b_already_inject_value, b.residual AS b_residual, b.alarm1 AS b_alarm1, b.alarm2 AS b_alarm2, b.alarm3 AS b_alarm3, b.alarm4 AS b_alarm4, b.pressure_value AS b_pressure_value, b.pressure_uint AS b_pressure_uint, b.ts AS b_ts, b.dt AS b_dt, a.factory_num AS a_factory_num, a.equ_type AS a_equ_type, a.equ_num AS a_equ_num, a.work_sta AS a_work_sta, a.dept_name AS a_dept_name, a.room_no AS a_room_no, a.bed_no AS a_bed_no, a.state AS a_state, a.drug_name AS a_drug_name, a.inject_mode AS a_inject_mode, a.preset_value AS a_preset_value, a.speed AS a_speed, a.already_inject_time AS a_already_inject_time, a.remain_time AS a_remain_time, a.already_inject_value AS a_already_inject_value, a.residual AS a_residual, a.alarm1 AS a_alarm1, a.alarm2 AS a_alarm2, a.alarm3 AS a_alarm3, a.alarm4 AS a_alarm4, a.pressure_value AS a_pressure_value, a.pressure_uint AS a_pressure_uint, a.ts AS a_ts, a.dt AS a_dt
  FROM (SELECT * FROM after WHERE rn = 1) a
  LEFT JOIN (SELECT * FROM before WHERE rn = 1) b
    ON a.c = b.c AND a.dt = b.dt AND a.factory_num = b.factory_num
)
SELECT commit_id, '+I' AS row_kind, a_factory_num AS factory_num, a_equ_type AS equ_type, a_equ_num AS equ_num, a_work_sta AS work_sta, a_dept_name AS dept_name, a_room_no AS room_no, a_bed_no AS bed_no, a_state AS state, a_drug_name AS drug_name, a_inject_mode AS inject_mode, a_preset_value AS preset_value, a_speed AS speed, a_already_inject_time AS already_inject_time, a_remain_time AS remain_time, a_already_inject_value AS already_inject_value, a_residual AS residual, a_alarm1 AS alarm1, a_alarm2 AS alarm2, a_alarm3 AS alarm3, a_alarm4 AS alarm4, a_pressure_value AS pressure_value, a_pressure_uint AS pressure_uint, a_ts AS ts, a_dt AS dt FROM pairs WHERE bc IS NULL
UNION ALL
SELECT commit_id, '-U', b_factory_num, b_equ_type, b_equ_num, b_work_sta, b_dept_name, b_room_no, b_bed_no, b_state, b_drug_name, b_inject_mode, b_preset_value, b_speed, b_already_inject_time, b_remain_time, b_already_inject_value, b_residual, b_alarm1, b_alarm2, b_alarm3, b_alarm4, b_pressure_value, b_pressure_uint, b_ts, b_dt FROM pairs
  WHERE bc IS NOT NULL AND (a_factory_num IS DISTINCT FROM b_factory_num OR a_equ_type IS DISTINCT FROM b_equ_type OR a_equ_num IS DISTINCT FROM b_equ_num OR a_work_sta IS DISTINCT FROM b_work_sta OR a_dept_name IS DISTINCT FROM b_dept_name OR a_room_no IS DISTINCT FROM b_room_no OR a_bed_no IS DISTINCT FROM b_bed_no OR a_state IS DISTINCT FROM b_state OR a_drug_name IS DISTINCT FROM b_drug_name OR a_inject_mode IS DISTINCT FROM b_inject_mode OR a_preset_value IS DISTINCT FROM b_preset_value OR a_speed IS DISTINCT FROM b_speed OR a_already_inject_time IS DISTINCT FROM b_already_inject_time OR a_remain_time IS DISTINCT FROM b_remain_time OR a_already_inject_value IS DISTINCT FROM b_already_inject_value OR a_residual IS DISTINCT FROM b_residual OR a_alarm1 IS DISTINCT FROM b_alarm1 OR a_alarm2 IS DISTINCT FROM b_alarm2 OR a_alarm3 IS DISTINCT FROM b_alarm3 OR a_alarm4 IS DISTINCT FROM b_alarm4 OR a_pressure_value IS DISTINCT FROM b_pressure_value OR a_pressure_uint IS DISTINCT FROM b_pressure_uint OR a_ts IS DISTINCT FROM b_ts OR a_dt IS DISTINCT FROM b_dt)
UNION ALL
SELECT commit_id, '+U', a_factory_num, a_equ_type, a_equ_num, a_work_sta, a_dept_name, a_room_no, a_bed_no, a_state, a_drug_name, a_inject_mode, a_preset_value, a_speed, a_already_inject_time, a_remain_time, a_already_inject_value, a_residual, a_alarm1, a_alarm2, a_alarm3, a_alarm4, a_pressure_value, a_pressure_uint, a_ts, a_dt FROM pairs
  WHERE bc IS NOT NULL AND (a_factory_num IS DISTINCT FROM b_factory_num OR a_equ_type IS DISTINCT FROM b_equ_type OR a_equ_num IS DISTINCT FROM b_equ_num OR a_work_sta IS DISTINCT FROM b_work_sta OR a_dept_name IS DISTINCT FROM b_dept_name OR a_room_no IS DISTINCT FROM b_room_no OR a_bed_no IS DISTINCT FROM b_bed_no OR a_state IS DISTINCT FROM b_state OR a_drug_name IS DISTINCT FROM b_drug_name OR a_inject_mode IS DISTINCT FROM b_inject_mode OR a_preset_value IS DISTINCT FROM b_preset_value OR a_speed IS DISTINCT FROM b_speed OR a_already_inject_time IS DISTINCT FROM b_already_inject_time OR a_remain_time IS DISTINCT FROM b_remain_time OR a_already_inject_value IS DISTINCT FROM b_already_inject_value OR a_residual IS DISTINCT FROM b_residual OR a_alarm1 IS DISTINCT FROM b_alarm1 OR a_alarm2 IS DISTINCT FROM b_alarm2 OR a_alarm3 IS DISTINCT FROM b_alarm3 OR a_alarm4 IS DISTINCT FROM b_alarm4 OR a_pressure_value IS DISTINCT FROM b_pressure_value OR a_pressure_uint IS DISTINCT FROM b_pressure_uint OR a_ts IS DISTINCT FROM b_ts OR a_dt IS DISTINCT FROM b_dt)
