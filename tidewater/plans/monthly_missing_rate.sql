-- Share of fleet vessel-days (2026-07-01 to 2026-12-31) without a consumption report,
-- per division and month; a vessel reported on a day with any machine row for that event date.
WITH vessels AS (
    SELECT regexp_replace(trim(IMONo), '\.0$', '') AS IMONo, min(Division) AS Division
    FROM fleet WHERE IMONo IS NOT NULL GROUP BY 1
),
days AS (SELECT unnest(generate_series(DATE '2026-07-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day),
reported AS (
    SELECT DISTINCT regexp_replace(trim(imo_no), '\.0$', '') AS IMONo,
           coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE AS day
    FROM consumption_events WHERE imo_no IS NOT NULL AND machine_id IS NOT NULL
),
k AS (
    SELECT v.Division, v.IMONo, d.day, r.IMONo IS NULL AS missing
    FROM vessels v CROSS JOIN days d
    LEFT JOIN reported r ON r.IMONo = v.IMONo AND r.day = d.day
)
SELECT Division, date_trunc('month', day)::DATE AS month, count(*) AS vessel_days,
       count(*) FILTER (WHERE missing) AS missing_days,
       count(*) FILTER (WHERE missing) / count(*) AS missing_rate
FROM k GROUP BY 1, 2
