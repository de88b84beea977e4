-- Each pump's latest message by device time (ties to the later arrival) and its message count.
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
), r AS (
  SELECT usable.*, row_number() OVER (PARTITION BY factory_num ORDER BY ts DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn,
         count(*) OVER (PARTITION BY factory_num) AS messages
  FROM usable
)
SELECT factory_num, ts, json_extract_string(data, '$.state') AS state,
       json_extract_string(data, '$.deptName') AS dept_name, json_extract_string(data, '$.roomNo') AS room_no,
       json_extract_string(data, '$.bedNo') AS bed_no, json_extract_string(data, '$.drugName') AS drug_name, messages
FROM r WHERE rn = 1
