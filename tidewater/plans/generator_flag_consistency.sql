-- Generator rows whose own in-use flag reads 0.
WITH own AS (
    SELECT event_id, imo_no, machine_id, CASE machine_id WHEN 1 THEN is_dg1_used WHEN 2 THEN is_dg2_used WHEN 3 THEN is_dg3_used WHEN 4 THEN is_dg4_used END AS flag_text, drop_date
    FROM consumption_events WHERE machine_id BETWEEN 1 AND 4
)
SELECT * FROM own WHERE CASE WHEN flag_text IS NULL THEN 0 WHEN flag_text IN ('TRUE', 'True') THEN 1 WHEN flag_text IN ('FALSE', 'False') THEN 0 WHEN try_cast(flag_text AS DOUBLE) = 1 THEN 1 WHEN try_cast(flag_text AS DOUBLE) = 0 THEN 0 END::INTEGER = 0
