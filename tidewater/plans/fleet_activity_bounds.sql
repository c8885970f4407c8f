-- Exact counts of every period, and the rates between which its estimated quantiles must lie.
WITH periods AS (
    SELECT d::DATE AS end_date, length::INTEGER AS length
    FROM generate_series(DATE '2026-07-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d), unnest([7, 28, 91]) l(length)
),
kept AS (
    SELECT reporttime::DATE AS day, imono FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND reporttime IS NOT NULL
),
rates AS (SELECT strptime(event_date, '%d-%m-%Y')::DATE AS day, oil_consumption_rate AS rate FROM {boiler_history}),
reports AS (
    SELECT end_date, length, count(day) AS reports, count(DISTINCT imono) AS vessels
    FROM periods LEFT JOIN kept ON day <= end_date AND day > end_date - length GROUP BY ALL
),
levels AS (
    SELECT end_date, length, count(rate) AS rates, quantile_disc(rate, [0.48, 0.52, 0.88, 0.92]) AS bounds
    FROM periods LEFT JOIN rates ON day <= end_date AND day > end_date - length GROUP BY ALL
)
SELECT end_date, length, reports, vessels, rates, bounds FROM reports JOIN levels USING (end_date, length)
