-- Pumps of each local day by department and state of their last frame.
WITH f AS (
  SELECT *, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt FROM pump_frames
  WHERE factoryNum IS NOT NULL AND ts IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dt, factoryNum ORDER BY ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn FROM f
)
SELECT dt, deptName AS dept_name, state, count(*) AS pumps, max(ts) AS last_ts FROM r WHERE rn = 1 GROUP BY ALL
