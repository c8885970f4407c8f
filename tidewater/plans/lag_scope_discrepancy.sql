-- Reports (run date 2026-12-31) whose propelling hours differ between the
-- increment-only lag and the lag seeded from history.
SELECT b.eventid, b.imono, b.reporttime, b.PropHours AS batch_prop_hours, t.PropHours AS true_prop_hours,
       b.CumuPropHours AS batch_total, t.CumuPropHours AS true_total
FROM (
WITH kept AS (
    SELECT eventid, imono, reporttime, spantype, spantime
    FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL
),
hist AS (
    SELECT *, lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid) AS LastSpanType
    FROM kept WHERE reporttime < TIMESTAMP '2026-12-30 00:00:00'
),
inc AS (
    SELECT *, lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid) AS LastSpanType
    FROM kept WHERE reporttime >= TIMESTAMP '2026-12-28 00:00:00'
),
cut AS (SELECT min(reporttime) AS c FROM inc),
merged AS (
    SELECT hist.* FROM hist, cut WHERE cut.c IS NULL OR hist.reporttime < cut.c
    UNION ALL
    SELECT * FROM inc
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
    FROM merged
)
SELECT eventid, imono, reporttime, spantype, spantime, LastSpanType::INTEGER AS LastSpanType, PropHours,
       secs::DOUBLE / 3600 AS NewPropHours,
       (sum(secs) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 3600 AS CumuPropHours
FROM hours
) b
JOIN (
WITH kept AS (
    SELECT eventid, imono, reporttime, spantype, spantime
    FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL
),
hist AS (
    SELECT *, lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid) AS stored_last
    FROM kept WHERE reporttime < TIMESTAMP '2026-12-30 00:00:00'
),
inc AS (SELECT * FROM kept WHERE reporttime >= TIMESTAMP '2026-12-28 00:00:00'),
cut AS (SELECT min(reporttime) AS c FROM inc),
merged AS (
    SELECT hist.*, false AS from_inc FROM hist, cut WHERE cut.c IS NULL OR hist.reporttime < cut.c
    UNION ALL
    SELECT *, NULL AS stored_last, true AS from_inc FROM inc
),
lagged AS (
    SELECT *, CASE WHEN from_inc
                   THEN lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid)
                   ELSE stored_last END AS LastSpanType
    FROM merged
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
) t ON t.eventid = b.eventid
WHERE b.PropHours IS DISTINCT FROM t.PropHours
