-- What became of every message, by the local day of its arrival.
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
), c AS (
  SELECT *, json_extract_string(data, '$.factoryNum') AS factory_num, json_extract_string(data, '$.deptName') AS dept_name,
         json_extract_string(data, '$.roomNo') AS room_no, json_extract_string(data, '$.bedNo') AS bed_no,
         strftime(epoch_ms(epoch_ms(broker_ts) + 28800000), '%Y-%m-%d') AS arrival_day,
         CASE WHEN NOT is_object OR data IS NULL OR json_extract_string(data, '$.factoryNum') IS NULL OR ts IS NULL THEN 'unusable'
              WHEN json_extract_string(data, '$.state') IS DISTINCT FROM '0x02' THEN 'other_state' ELSE 'good' END AS fate
  FROM msg
), k AS (
  SELECT *, row_number() OVER (PARTITION BY fate, factory_num, ts ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) AS rn,
         CASE WHEN dept_name IS NULL OR room_no IS NULL OR bed_no IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(dept_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed_no, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM c
), o AS (
  SELECT DISTINCT inpati_id, advice_num, ts, CASE WHEN depart_code IS NULL OR inpward_room IS NULL OR inpward_bedno IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM inpatient_orders
), f AS (
  SELECT arrival_day, CASE WHEN fate <> 'good' THEN fate WHEN rn > 1 THEN 'superseded'
                           WHEN location_id IN (SELECT location_id FROM o WHERE location_id IS NOT NULL) THEN 'enriched' ELSE 'unmatched' END AS fate FROM k
)
SELECT arrival_day, count(*) AS messages, count(*) FILTER (WHERE fate = 'unusable') AS unusable,
       count(*) FILTER (WHERE fate = 'other_state') AS other_state, count(*) FILTER (WHERE fate = 'superseded') AS superseded,
       count(*) FILTER (WHERE fate = 'unmatched') AS unmatched, count(*) FILTER (WHERE fate = 'enriched') AS enriched
FROM f GROUP BY arrival_day
