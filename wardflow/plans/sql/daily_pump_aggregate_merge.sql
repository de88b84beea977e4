-- Per pump and day: greatest speed, summed volume, latest non-null value for other columns.
WITH f AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, factoryNum AS factory_num, equType AS equ_type, equNum AS equ_num, workSta AS work_sta, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, state AS state, drugName AS drug_name, injectMode AS inject_mode, presetValue AS preset_value, speed AS speed, alreadyInjectTime AS already_inject_time, remainTime AS remain_time, alreadyInjectValue AS already_inject_value, residual AS residual, alarm1 AS alarm1, alarm2 AS alarm2, alarm3 AS alarm3, alarm4 AS alarm4, pressureValue AS pressure_value, pressureUint AS pressure_uint, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt,
         epoch_ms(broker_ts) // 60000 AS commit_id
  FROM pump_frames WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
)
SELECT factory_num, arg_max(equ_type, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE equ_type IS NOT NULL) AS equ_type, arg_max(equ_num, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE equ_num IS NOT NULL) AS equ_num, arg_max(work_sta, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE work_sta IS NOT NULL) AS work_sta, arg_max(dept_name, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE dept_name IS NOT NULL) AS dept_name, arg_max(room_no, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE room_no IS NOT NULL) AS room_no, arg_max(bed_no, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE bed_no IS NOT NULL) AS bed_no, arg_max(state, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE state IS NOT NULL) AS state, arg_max(drug_name, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE drug_name IS NOT NULL) AS drug_name, arg_max(inject_mode, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE inject_mode IS NOT NULL) AS inject_mode, arg_max(preset_value, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE preset_value IS NOT NULL) AS preset_value, max(speed) AS speed, arg_max(already_inject_time, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE already_inject_time IS NOT NULL) AS already_inject_time, arg_max(remain_time, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE remain_time IS NOT NULL) AS remain_time, CAST(sum(already_inject_value) AS FLOAT) AS already_inject_value, arg_max(residual, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE residual IS NOT NULL) AS residual, arg_max(alarm1, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE alarm1 IS NOT NULL) AS alarm1, arg_max(alarm2, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE alarm2 IS NOT NULL) AS alarm2, arg_max(alarm3, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE alarm3 IS NOT NULL) AS alarm3, arg_max(alarm4, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE alarm4 IS NOT NULL) AS alarm4, arg_max(pressure_value, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE pressure_value IS NOT NULL) AS pressure_value, arg_max(pressure_uint, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE pressure_uint IS NOT NULL) AS pressure_uint, arg_max(ts, (ts, broker_ts, partition_id, msg_offset)) FILTER (WHERE ts IS NOT NULL) AS ts, dt FROM f GROUP BY dt, factory_num
