-- Cylinder oil (kg) per vessel and month: feed rate x output x propelling hours / 1000.
WITH h AS (
WITH kept AS (
    SELECT eventid, imono, reporttime, spantype, spantime
    FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL
),
lagged AS (
    SELECT *, lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid) AS LastSpanType
    FROM kept
),
hours AS (
    SELECT *,
        CASE WHEN LastSpanType = 3 AND spantime IS NOT NULL THEN
            CASE WHEN spantime::TIME = TIME '00:00:00' THEN '24:00:00'
                 WHEN microsecond(spantime) % 1000000 = 0 THEN strftime(spantime, '%H:%M:%S')
                 ELSE strftime(spantime, '%H:%M:%S.%f') END
        END AS PropHours,
        CASE WHEN LastSpanType = 3 AND spantime IS NOT NULL THEN
            CASE WHEN spantime::TIME = TIME '00:00:00' THEN 86400::DECIMAL(20, 6)
                 ELSE (hour(spantime) * 3600 + minute(spantime) * 60)::DECIMAL(20, 6)
                      + microsecond(spantime)::DECIMAL(20, 6) / 1000000 END
            ELSE 0::DECIMAL(20, 6) END AS secs
    FROM lagged
)
SELECT eventid, imono, reporttime, spantype, spantime, LastSpanType::INTEGER AS LastSpanType, PropHours,
       secs::DOUBLE / 3600 AS NewPropHours,
       (sum(secs) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 3600 AS CumuPropHours
FROM hours
)
SELECT h.imono, date_trunc('month', h.reporttime)::DATE AS month,
       sum(f.qa * e.aveoutput * h.NewPropHours / 1000) AS oil_kg, count(*) AS rows
FROM h JOIN engine_info e USING (eventid) JOIN feed_rate f ON f.imono = h.imono AND f.reporttime = h.reporttime
WHERE h.reporttime IS NOT NULL GROUP BY 1, 2
