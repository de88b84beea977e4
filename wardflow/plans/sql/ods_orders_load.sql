-- One order row per (dt, inpati_id, ts): identical rows once, greatest advice_num wins;
-- equal order numbers fall back to the other columns in order, nulls lowest.
WITH o AS (SELECT DISTINCT * FROM inpatient_orders), r AS (
  SELECT *, row_number() OVER (PARTITION BY dt, inpati_id, ts ORDER BY advice_num DESC NULLS LAST,
    inpati_id DESC NULLS LAST, p_name DESC NULLS LAST, sex_name DESC NULLS LAST, birthday DESC NULLS LAST, advice_num DESC NULLS LAST, reviewer_name DESC NULLS LAST, depart_code DESC NULLS LAST, depart_name DESC NULLS LAST, inpward_room DESC NULLS LAST, inpward_bedno DESC NULLS LAST, create_time DESC NULLS LAST, update_time DESC NULLS LAST, ts DESC NULLS LAST, dt DESC NULLS LAST) AS rn FROM o
)
SELECT inpati_id, p_name, sex_name, birthday, advice_num, reviewer_name, depart_code, depart_name, inpward_room, inpward_bedno, create_time, update_time, ts, dt FROM r WHERE rn = 1
