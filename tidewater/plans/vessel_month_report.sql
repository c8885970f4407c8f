-- Hours, cylinder oil, boiler consumption and days without a report of every vessel and month.
WITH hours AS (SELECT imono, month, prop_hours FROM {monthly_propelling_hours}),
oil AS (SELECT imono, month, oil_kg FROM {cylinder_oil_consumed}),
boiler AS (
    SELECT try_cast(trim(imo_no) AS BIGINT) AS imono, date_trunc('month', strptime(event_date, '%d-%m-%Y'))::DATE AS month,
           count(*) AS boiler_rows, avg(oil_consumption_rate) AS avg_boiler_rate
    FROM {boiler_history} WHERE event_date IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT try_cast(regexp_replace(trim(IMONo), '\.0$', '') AS BIGINT) AS imono, min(Division) AS Division FROM fleet GROUP BY ALL
),
reported AS (
    SELECT DISTINCT try_cast(regexp_replace(trim(imo_no), '\.0$', '') AS BIGINT) AS imono,
           coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE AS day
    FROM consumption_events WHERE machine_id IS NOT NULL
),
days AS (SELECT imono, unnest(generate_series(DATE '2026-07-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day FROM listed WHERE imono IS NOT NULL),
missing AS (
    SELECT d.imono, date_trunc('month', d.day)::DATE AS month, count(*) FILTER (WHERE r.imono IS NULL) AS missing_days
    FROM days d LEFT JOIN reported r ON r.imono = d.imono AND r.day = d.day GROUP BY ALL
),
keys AS (
    SELECT imono, month FROM hours UNION SELECT imono, month FROM oil UNION SELECT imono, month FROM boiler UNION SELECT imono, month FROM missing
),
names AS (SELECT imono, min(vesselname) AS vesselname FROM vessel_info GROUP BY ALL)
SELECT imono, month, vesselname, Division, prop_hours, oil_kg, coalesce(boiler_rows, 0) AS boiler_rows, avg_boiler_rate, missing_days
FROM keys LEFT JOIN hours USING (imono, month) LEFT JOIN oil USING (imono, month) LEFT JOIN boiler USING (imono, month)
LEFT JOIN missing USING (imono, month) LEFT JOIN names USING (imono) LEFT JOIN listed USING (imono)
WHERE imono IS NOT NULL AND month IS NOT NULL
