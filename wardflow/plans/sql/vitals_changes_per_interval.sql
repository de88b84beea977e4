-- Net change of each assembled vitals row per two-minute interval of broker time.
WITH fr AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, startDate AS start_date, equId AS equ_id, deptName AS dept_name, roomNo AS room_no, bedNo AS bed_no, HR AS hr, PVCs AS pvcs, RR AS rr, SpO2 AS spo2, PR AS pr, ts,
         strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt, epoch_ms(broker_ts) // 120000 AS iv
  FROM monitor_fragments WHERE equId IS NOT NULL AND ts IS NOT NULL
), touched AS (SELECT DISTINCT dt, equ_id, ts, iv FROM fr),
after AS (
  SELECT t.iv, t.dt, t.equ_id, t.ts,
         arg_max(f.start_date, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.start_date IS NOT NULL) AS start_date, arg_max(f.dept_name, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.dept_name IS NOT NULL) AS dept_name, arg_max(f.room_no, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.room_no IS NOT NULL) AS room_no, arg_max(f.bed_no, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.bed_no IS NOT NULL) AS bed_no, arg_max(f.hr, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.hr IS NOT NULL) AS hr, arg_max(f.pvcs, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.pvcs IS NOT NULL) AS pvcs, arg_max(f.rr, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.rr IS NOT NULL) AS rr, arg_max(f.spo2, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.spo2 IS NOT NULL) AS spo2, arg_max(f.pr, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.pr IS NOT NULL) AS pr
  FROM touched t JOIN fr f ON f.dt = t.dt AND f.equ_id = t.equ_id AND f.ts = t.ts AND f.iv <= t.iv
  GROUP BY t.iv, t.dt, t.equ_id, t.ts
), before AS (
  SELECT t.iv, t.dt, t.equ_id, t.ts, count(f.ts) AS n,
         arg_max(f.start_date, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.start_date IS NOT NULL) AS start_date, arg_max(f.dept_name, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.dept_name IS NOT NULL) AS dept_name, arg_max(f.room_no, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.room_no IS NOT NULL) AS room_no, arg_max(f.bed_no, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.bed_no IS NOT NULL) AS bed_no, arg_max(f.hr, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.hr IS NOT NULL) AS hr, arg_max(f.pvcs, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.pvcs IS NOT NULL) AS pvcs, arg_max(f.rr, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.rr IS NOT NULL) AS rr, arg_max(f.spo2, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.spo2 IS NOT NULL) AS spo2, arg_max(f.pr, (f.broker_ts, f.partition_id, f.msg_offset)) FILTER (WHERE f.pr IS NOT NULL) AS pr
  FROM touched t LEFT JOIN fr f ON f.dt = t.dt AND f.equ_id = t.equ_id AND f.ts = t.ts AND f.iv < t.iv
  GROUP BY t.iv, t.dt, t.equ_id, t.ts
), p AS (
  SELECT a.iv, b.n, a.start_date AS a_start_date, b.start_date AS b_start_date, a.dept_name AS a_dept_name, b.dept_name AS b_dept_name, a.room_no AS a_room_no, b.room_no AS b_room_no, a.bed_no AS a_bed_no, b.bed_no AS b_bed_no, a.hr AS a_hr, b.hr AS b_hr, a.pvcs AS a_pvcs, b.pvcs AS b_pvcs, a.rr AS a_rr, b.rr AS b_rr, a.spo2 AS a_spo2, b.spo2 AS b_spo2, a.pr AS a_pr, b.pr AS b_pr, a.equ_id, a.ts, a.dt
  FROM after a JOIN before b USING (iv, dt, equ_id, ts)
)
SELECT make_timestamp(iv * 120 * 1000000) AS interval_start, '+I' AS row_kind,
       a_start_date AS start_date, equ_id, a_dept_name AS dept_name, a_room_no AS room_no, a_bed_no AS bed_no, a_hr AS hr, a_pvcs AS pvcs, a_rr AS rr, a_spo2 AS spo2, a_pr AS pr, ts, dt FROM p WHERE n = 0
UNION ALL
SELECT make_timestamp(iv * 120 * 1000000), '-U', b_start_date, equ_id, b_dept_name, b_room_no, b_bed_no, b_hr, b_pvcs, b_rr, b_spo2, b_pr, ts, dt
  FROM p WHERE n > 0 AND (a_start_date IS DISTINCT FROM b_start_date OR a_dept_name IS DISTINCT FROM b_dept_name OR a_room_no IS DISTINCT FROM b_room_no OR a_bed_no IS DISTINCT FROM b_bed_no OR a_hr IS DISTINCT FROM b_hr OR a_pvcs IS DISTINCT FROM b_pvcs OR a_rr IS DISTINCT FROM b_rr OR a_spo2 IS DISTINCT FROM b_spo2 OR a_pr IS DISTINCT FROM b_pr)
UNION ALL
SELECT make_timestamp(iv * 120 * 1000000), '+U', a_start_date, equ_id, a_dept_name, a_room_no, a_bed_no, a_hr, a_pvcs, a_rr, a_spo2, a_pr, ts, dt
  FROM p WHERE n > 0 AND (a_start_date IS DISTINCT FROM b_start_date OR a_dept_name IS DISTINCT FROM b_dept_name OR a_room_no IS DISTINCT FROM b_room_no OR a_bed_no IS DISTINCT FROM b_bed_no OR a_hr IS DISTINCT FROM b_hr OR a_pvcs IS DISTINCT FROM b_pvcs OR a_rr IS DISTINCT FROM b_rr OR a_spo2 IS DISTINCT FROM b_spo2 OR a_pr IS DISTINCT FROM b_pr)
