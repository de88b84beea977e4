-- Silences of more than a minute after a message of a pump whose latest status by device time is infusing.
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
), u AS (
  SELECT DISTINCT partition_id, msg_offset, broker_ts, ts, json_extract_string(data, '$.factoryNum') AS factory_num, json_extract_string(data, '$.state') AS state,
         json_extract_string(data, '$.deptName') AS dept_name, json_extract_string(data, '$.roomNo') AS room_no,
         json_extract_string(data, '$.bedNo') AS bed_no, json_extract_string(data, '$.drugName') AS drug_name
  FROM msg WHERE is_object AND data IS NOT NULL AND json_extract_string(data, '$.factoryNum') <> '' AND ts IS NOT NULL
), s AS (
  SELECT factory_num, broker_ts AS silent_from, lead(broker_ts) OVER w AS back_at,
         max(struct_pack(ts := ts, b := broker_ts, p := partition_id, m := msg_offset, state := state, dept_name := dept_name, room_no := room_no, bed_no := bed_no, drug_name := drug_name))
           OVER (PARTITION BY factory_num ORDER BY broker_ts, partition_id, msg_offset ROWS UNBOUNDED PRECEDING) AS st
  FROM u WINDOW w AS (PARTITION BY factory_num ORDER BY broker_ts, partition_id, msg_offset)
)
SELECT factory_num, silent_from, back_at, st.ts AS ts, st.dept_name AS dept_name, st.room_no AS room_no, st.bed_no AS bed_no, st.drug_name AS drug_name
FROM s WHERE st.state = '0x02' AND epoch_ms(coalesce(back_at, (SELECT max(broker_ts) FROM pump_messages))) - epoch_ms(silent_from) > 60000
