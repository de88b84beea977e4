-- Daily state folded from commits that ended by the end of the middle commit.
WITH f AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, factoryNum AS factory_num, equType AS equ_type, equNum AS equ_num, workSta AS work_sta, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, state AS state, drugName AS drug_name, injectMode AS inject_mode, presetValue AS preset_value, speed AS speed, alreadyInjectTime AS already_inject_time, remainTime AS remain_time, alreadyInjectValue AS already_inject_value, residual AS residual, alarm1 AS alarm1, alarm2 AS alarm2, alarm3 AS alarm3, alarm4 AS alarm4, pressureValue AS pressure_value, pressureUint AS pressure_uint, ts, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt,
         epoch_ms(broker_ts) // 60000 AS commit_id
  FROM pump_frames WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
), nums AS (
  SELECT commit_id, row_number() OVER (ORDER BY commit_id) AS no, count(*) OVER () AS n
  FROM (SELECT DISTINCT commit_id FROM f)
), mid AS (SELECT commit_id AS c FROM nums WHERE no = greatest(1, floor(n * 0.5))),
last AS (SELECT commit_id AS c FROM nums WHERE no = n), st AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY dt, factory_num ORDER BY ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn
    FROM f WHERE (commit_id + 1) * 60000 <= ((SELECT c FROM mid) + 1) * 60000) WHERE rn = 1
)
SELECT factory_num, equ_type, equ_num, work_sta, dept_name, room_no, bed_no, state, drug_name, inject_mode, preset_value, speed, already_inject_time, remain_time, already_inject_value, residual, alarm1, alarm2, alarm3, alarm4, pressure_value, pressure_uint, ts, dt FROM st
