-- Distinct raw bed triples from orders, pump frames and monitor fragments with their hashed id.
WITH t AS (
  SELECT depart_code AS dept, inpward_room AS room, inpward_bedno AS bed FROM inpatient_orders
  UNION SELECT deptName, roomNo, bedNo FROM pump_frames
  UNION SELECT deptName, roomNo, bedNo FROM monitor_fragments
)
SELECT dept, room, bed, CASE WHEN dept IS NULL OR room IS NULL OR bed IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(dept, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(dept, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(bed, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id
FROM t WHERE dept IS NOT NULL AND room IS NOT NULL AND bed IS NOT NULL
