-- Per 60-second commit: frames, running total and watermark (greatest ts so far minus 1 s).
WITH f AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, ts FROM pump_frames
), c AS (
  SELECT epoch_ms(broker_ts) // 60000 AS commit_id, count(*) AS n, max(ts) AS mx FROM f GROUP BY 1
)
SELECT commit_id, make_timestamp((commit_id + 1) * 60 * 1000000) AS commit_time, n AS rows,
       sum(n) OVER w AS total_rows, max(mx) OVER w - 1000 AS watermark
FROM c WINDOW w AS (ORDER BY commit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
