-- Hours of a vessel's day that event spans cover: overlapping spans are first merged into islands.
WITH parsed AS (
    SELECT vessel_id, event_id,
           coalesce(try_strptime(span_time, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(span_time, '%Y-%m-%d %H:%M:%S %z')) AS a,
           coalesce(try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S %z')) AS b
    FROM consumption_events WHERE vessel_id IS NOT NULL
),
spans AS (SELECT DISTINCT vessel_id, event_id, a AT TIME ZONE 'UTC' AS a, b AT TIME ZONE 'UTC' AS b FROM parsed WHERE a < b),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b, INTERVAL 1 DAY)) AS d FROM spans),
cut AS (SELECT vessel_id, d::DATE AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b FROM days WHERE b > d),
marked AS (
    SELECT *, coalesce(a > max(b) OVER (PARTITION BY vessel_id, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
    FROM cut
),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY vessel_id, day ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM marked),
islands AS (
    SELECT vessel_id, day, island, count(*) AS spans, sum(date_diff('microsecond', a, b)) AS reported,
           date_diff('microsecond', min(a), max(b)) AS covered
    FROM numbered GROUP BY ALL
)
SELECT vessel_id, day, sum(spans)::BIGINT AS spans, sum(reported) / 3.6e9 AS reported_hours, sum(covered) / 3.6e9 AS covered_hours
FROM islands GROUP BY ALL
