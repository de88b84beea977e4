-- One vitals row per (dt, equ_id, ts): each column its latest non-null value by arrival.
WITH fr AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, startDate AS start_date, equId AS equ_id, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, HR AS hr, PVCs AS pvcs, RR AS rr, SpO2 AS spo2, PR AS pr, ts,
         strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt
  FROM monitor_fragments WHERE equId IS NOT NULL AND ts IS NOT NULL
), v AS (
  SELECT arg_max(start_date, (broker_ts, partition_id, msg_offset)) FILTER (WHERE start_date IS NOT NULL) AS start_date, arg_max(dept_name, (broker_ts, partition_id, msg_offset)) FILTER (WHERE dept_name IS NOT NULL) AS dept_name, arg_max(room_no, (broker_ts, partition_id, msg_offset)) FILTER (WHERE room_no IS NOT NULL) AS room_no, arg_max(bed_no, (broker_ts, partition_id, msg_offset)) FILTER (WHERE bed_no IS NOT NULL) AS bed_no, arg_max(hr, (broker_ts, partition_id, msg_offset)) FILTER (WHERE hr IS NOT NULL) AS hr, arg_max(pvcs, (broker_ts, partition_id, msg_offset)) FILTER (WHERE pvcs IS NOT NULL) AS pvcs, arg_max(rr, (broker_ts, partition_id, msg_offset)) FILTER (WHERE rr IS NOT NULL) AS rr, arg_max(spo2, (broker_ts, partition_id, msg_offset)) FILTER (WHERE spo2 IS NOT NULL) AS spo2, arg_max(pr, (broker_ts, partition_id, msg_offset)) FILTER (WHERE pr IS NOT NULL) AS pr,
         equ_id, ts, dt
  FROM fr GROUP BY dt, equ_id, ts
)
SELECT start_date, equ_id, dept_name, room_no, bed_no, hr, pvcs, rr, spo2, pr, ts, dt FROM v
