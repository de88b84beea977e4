-- Running count of each word up to and including each message, in arrival order.
WITH w AS (SELECT DISTINCT partition_id, msg_offset, broker_ts, word FROM word_events WHERE word IS NOT NULL)
SELECT partition_id, msg_offset, word,
       count(*) OVER (PARTITION BY word ORDER BY broker_ts, partition_id, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM w
