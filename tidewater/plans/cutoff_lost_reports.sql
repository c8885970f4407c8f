-- History rows (run date 2026-12-31) at or after the increment's earliest time whose
-- vessel has no row in the increment.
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
hours AS (
    SELECT *,
        CASE WHEN LastSpanType = 3 AND spantime IS NOT NULL THEN
            CASE WHEN spantime::TIME = TIME '00:00:00' THEN '24:00:00'
                 WHEN microsecond(spantime) % 1000000 = 0 THEN strftime(spantime, '%H:%M:%S')
                 ELSE strftime(spantime, '%H:%M:%S.%f') END
        END AS PropHours
    FROM hist
)
SELECT h.eventid, h.imono, h.reporttime, h.PropHours
FROM hours h, cut
WHERE h.reporttime >= cut.c AND h.imono NOT IN (SELECT imono FROM inc)
