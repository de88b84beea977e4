-- Consecutive orders of one patient at a bed form an occupancy; it ends when the next begins.
WITH o AS (
  SELECT DISTINCT * FROM inpatient_orders
), lo AS (
  SELECT o.*, CASE WHEN depart_code IS NULL OR inpward_room IS NULL OR inpward_bedno IS NULL THEN NULL ELSE (xor((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)), ((list_reduce(list_transform(string_split((regexp_replace(depart_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_room, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') || regexp_replace(inpward_bedno, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), ''), lambda ch: unicode(ch)::BIGINT), lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)) >> 16)) & 2147483647) END AS location_id FROM o
  WHERE depart_code IS NOT NULL AND inpward_room IS NOT NULL AND inpward_bedno IS NOT NULL
), seq AS (
  SELECT lo.*, lag(inpati_id) OVER w AS prev_id, lag(ts) OVER w IS NULL AND row_number() OVER w = 1 AS first_order,
         lag(inpati_id) OVER w AS p_inpati_id, lag(p_name) OVER w AS p_p_name, lag(sex_name) OVER w AS p_sex_name, lag(birthday) OVER w AS p_birthday, lag(advice_num) OVER w AS p_advice_num, lag(reviewer_name) OVER w AS p_reviewer_name, lag(depart_code) OVER w AS p_depart_code, lag(depart_name) OVER w AS p_depart_name, lag(inpward_room) OVER w AS p_inpward_room, lag(inpward_bedno) OVER w AS p_inpward_bedno, lag(create_time) OVER w AS p_create_time, lag(update_time) OVER w AS p_update_time
  FROM lo WINDOW w AS (PARTITION BY location_id ORDER BY ts, advice_num NULLS FIRST,
                       inpati_id NULLS FIRST, p_name NULLS FIRST, sex_name NULLS FIRST, birthday NULLS FIRST, advice_num NULLS FIRST, reviewer_name NULLS FIRST, depart_code NULLS FIRST, depart_name NULLS FIRST, inpward_room NULLS FIRST, inpward_bedno NULLS FIRST, create_time NULLS FIRST, update_time NULLS FIRST, dt NULLS FIRST)
), isl AS (
  SELECT seq.*, sum(CASE WHEN first_order OR prev_id IS DISTINCT FROM inpati_id THEN 1 ELSE 0 END)
         OVER (PARTITION BY location_id ORDER BY ts, advice_num NULLS FIRST,
               inpati_id NULLS FIRST, p_name NULLS FIRST, sex_name NULLS FIRST, birthday NULLS FIRST, advice_num NULLS FIRST, reviewer_name NULLS FIRST, depart_code NULLS FIRST, depart_name NULLS FIRST, inpward_room NULLS FIRST, inpward_bedno NULLS FIRST, create_time NULLS FIRST, update_time NULLS FIRST, dt NULLS FIRST ROWS UNBOUNDED PRECEDING) AS occ
  FROM seq
), g AS (SELECT location_id, occ, any_value(inpati_id) AS inpati_id, min(ts) AS start_ts, count(*) AS orders
         FROM isl GROUP BY location_id, occ)
SELECT location_id, inpati_id, start_ts, lead(start_ts) OVER (PARTITION BY location_id ORDER BY occ) AS end_ts, orders
FROM g
