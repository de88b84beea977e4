-- Each pump's frame with the greatest device time per local day, ties to the later arrival.
WITH f AS (
  SELECT *, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt FROM pump_frames
  WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dt, factoryNum ORDER BY ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn FROM f
)
SELECT factoryNum AS factory_num, equType AS equ_type, equNum AS equ_num, workSta AS work_sta, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, state AS state, drugName AS drug_name, injectMode AS inject_mode, presetValue AS preset_value, speed AS speed, alreadyInjectTime AS already_inject_time, remainTime AS remain_time, alreadyInjectValue AS already_inject_value, residual AS residual, alarm1 AS alarm1, alarm2 AS alarm2, alarm3 AS alarm3, alarm4 AS alarm4, pressureValue AS pressure_value, pressureUint AS pressure_uint, ts, dt FROM r WHERE rn = 1
