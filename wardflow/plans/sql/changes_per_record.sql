-- Each write in arrival order: +I for the first of its key, else -U previous and +U this frame.
WITH f AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, factoryNum AS factory_num, equType AS equ_type, equNum AS equ_num, workSta AS work_sta, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, state AS state, drugName AS drug_name, injectMode AS inject_mode, presetValue AS preset_value, speed AS speed, alreadyInjectTime AS already_inject_time, remainTime AS remain_time, alreadyInjectValue AS already_inject_value, residual AS residual, alarm1 AS alarm1, alarm2 AS alarm2, alarm3 AS alarm3, alarm4 AS alarm4, pressureValue AS pressure_value, pressureUint AS pressure_uint, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt,
         epoch_ms(broker_ts) // 60000 AS commit_id
  FROM pump_frames WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
), l AS (
  SELECT f.*, lag(factory_num) OVER w AS p_factory_num, lag(equ_type) OVER w AS p_equ_type, lag(equ_num) OVER w AS p_equ_num, lag(work_sta) OVER w AS p_work_sta, lag(dept_name) OVER w AS p_dept_name, lag(room_no) OVER w AS p_room_no, lag(bed_no) OVER w AS p_bed_no, lag(state) OVER w AS p_state, lag(drug_name) OVER w AS p_drug_name, lag(inject_mode) OVER w AS p_inject_mode, lag(preset_value) OVER w AS p_preset_value, lag(speed) OVER w AS p_speed, lag(already_inject_time) OVER w AS p_already_inject_time, lag(remain_time) OVER w AS p_remain_time, lag(already_inject_value) OVER w AS p_already_inject_value, lag(residual) OVER w AS p_residual, lag(alarm1) OVER w AS p_alarm1, lag(alarm2) OVER w AS p_alarm2, lag(alarm3) OVER w AS p_alarm3, lag(alarm4) OVER w AS p_alarm4, lag(pressure_value) OVER w AS p_pressure_value, lag(pressure_uint) OVER w AS p_pressure_uint, lag(ts) OVER w AS p_ts, lag(dt) OVER w AS p_dt,
         lag(msg_offset) OVER w IS NULL AND lag(partition_id) OVER w IS NULL AS first_write
  FROM f WINDOW w AS (PARTITION BY dt, factory_num ORDER BY broker_ts, partition_id, msg_offset)
)
SELECT partition_id, msg_offset, '+I' AS row_kind, factory_num, equ_type, equ_num, work_sta, dept_name, room_no, bed_no, state, drug_name, inject_mode, preset_value, speed, already_inject_time, remain_time, already_inject_value, residual, alarm1, alarm2, alarm3, alarm4, pressure_value, pressure_uint, ts, dt FROM l WHERE first_write
UNION ALL
SELECT partition_id, msg_offset, '-U', p_factory_num, p_equ_type, p_equ_num, p_work_sta, p_dept_name, p_room_no, p_bed_no, p_state, p_drug_name, p_inject_mode, p_preset_value, p_speed, p_already_inject_time, p_remain_time, p_already_inject_value, p_residual, p_alarm1, p_alarm2, p_alarm3, p_alarm4, p_pressure_value, p_pressure_uint, p_ts, p_dt FROM l WHERE NOT first_write
UNION ALL
SELECT partition_id, msg_offset, '+U', factory_num, equ_type, equ_num, work_sta, dept_name, room_no, bed_no, state, drug_name, inject_mode, preset_value, speed, already_inject_time, remain_time, already_inject_value, residual, alarm1, alarm2, alarm3, alarm4, pressure_value, pressure_uint, ts, dt FROM l WHERE NOT first_write
