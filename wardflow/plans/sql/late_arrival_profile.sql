-- Per pump and local day: messages, those over a minute late at the broker, and the worst delay.
WITH m AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, msg_key, value FROM pump_messages
), p AS (
  SELECT m.*, CASE WHEN json_valid(value) THEN value::JSON END AS j0 FROM m
), e AS (
  SELECT p.*, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p
), msg AS (
  SELECT e.*, j IS NOT NULL AS is_object,
         CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS data,
         json_extract_string(j, '$.ts') AS ts_text,
         CASE WHEN regexp_full_match(trim(json_extract_string(j, '$.ts')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(j, '$.ts')) AS BIGINT) END AS ts
  FROM e
), usable AS (
  SELECT msg.*, json_extract_string(data, '$.factoryNum') AS factory_num FROM msg
  WHERE is_object AND data IS NOT NULL AND json_extract_string(data, '$.factoryNum') IS NOT NULL AND ts IS NOT NULL
)
SELECT factory_num, strftime(epoch_ms(ts + 28800000), '%Y-%m-%d') AS dt, count(*) AS messages,
       count(*) FILTER (WHERE epoch_ms(broker_ts) - ts > 60000) AS late,
       max(epoch_ms(broker_ts) - ts) AS max_lateness_ms
FROM usable GROUP BY 1, 2
