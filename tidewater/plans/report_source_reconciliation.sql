-- Vessel-days (2026-07-01 to 2026-12-31) seen by only one feed.
WITH noon AS (
    SELECT DISTINCT imono, reporttime::DATE AS day FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND reporttime IS NOT NULL
),
cons AS (
    SELECT DISTINCT regexp_replace(trim(imo_no), '\.0$', '')::BIGINT AS imono,
           coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE AS day
    FROM consumption_events WHERE regexp_full_match(regexp_replace(trim(imo_no), '\.0$', ''), '[0-9]+')
),
n AS (SELECT * FROM noon WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'),
c AS (SELECT * FROM cons WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-12-31')
SELECT coalesce(n.imono, c.imono) AS imono, coalesce(n.day, c.day) AS day,
       CASE WHEN c.imono IS NULL THEN 'noon_only' ELSE 'consumption_only' END AS source
FROM n FULL JOIN c ON n.imono = c.imono AND n.day = c.day
WHERE n.imono IS NULL OR c.imono IS NULL
