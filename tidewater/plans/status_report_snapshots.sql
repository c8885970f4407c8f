-- Each drop's copy of the status report: fleet vessels on all days named so far, and what the drop corrected.
WITH vessels AS (SELECT DISTINCT regexp_replace(trim(IMONo), '\.0$', '') AS imo FROM fleet WHERE IMONo IS NOT NULL),
feed AS (
    SELECT drop_date, imo, machine_id, day
    FROM (SELECT drop_date, machine_id, regexp_replace(trim(imo_no), '\.0$', '') AS imo,
                 coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE AS day FROM consumption_events)
    SEMI JOIN vessels USING (imo) WHERE day IS NOT NULL
),
drops AS (SELECT DISTINCT drop_date AS d FROM consumption_events),
named AS (SELECT day, min(drop_date) AS named FROM feed GROUP BY ALL),
ok AS (SELECT imo, day, min(drop_date) AS since FROM feed WHERE machine_id IS NOT NULL GROUP BY ALL),
covered AS (SELECT d, count(day) AS days FROM drops LEFT JOIN named ON named <= d GROUP BY ALL),
counted AS (
    SELECT d, count(ok.day) AS ok_days, count(*) FILTER (WHERE since = d AND named < d) AS corrected_days
    FROM drops LEFT JOIN (ok JOIN named USING (day)) ON since <= d GROUP BY ALL
)
SELECT d + 1 AS snapshot_date, days, ok_days, days * (SELECT count(*) FROM vessels) - ok_days AS missing_days, corrected_days
FROM covered JOIN counted USING (d)
