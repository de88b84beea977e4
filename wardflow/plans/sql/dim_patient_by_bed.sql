-- Latest order (by ts, then advice_num) per hashed bed location.
WITH o AS (
  SELECT *, CASE WHEN depart_code IS NULL OR inpward_room IS NULL OR inpward_bedno IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM inpatient_orders
), r AS (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY ts DESC, advice_num DESC NULLS LAST,
    inpati_id DESC NULLS LAST, p_name DESC NULLS LAST, sex_name DESC NULLS LAST, birthday DESC NULLS LAST, advice_num DESC NULLS LAST, reviewer_name DESC NULLS LAST, depart_code DESC NULLS LAST, depart_name DESC NULLS LAST, inpward_room DESC NULLS LAST, inpward_bedno DESC NULLS LAST, create_time DESC NULLS LAST, update_time DESC NULLS LAST) AS rn
  FROM o WHERE location_id IS NOT NULL
)
SELECT location_id, inpati_id, p_name, sex_name, birthday, advice_num, reviewer_name, depart_code, depart_name, inpward_room, inpward_bedno, create_time, update_time FROM r WHERE rn = 1
