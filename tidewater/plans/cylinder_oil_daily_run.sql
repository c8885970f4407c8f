-- Daily cylinder-oil run for run date 2026-12-31: the enriched history before 2026-12-30
-- (hours as one batch), cut at the earliest time of the day's extract, plus the extract
-- with its lag inside the extract; totals recomputed, ties by event, output, feed rate and
-- then the registry columns.
WITH enriched AS (
WITH reports AS (
    SELECT * FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16')
),
vt AS (SELECT value, title FROM code_master WHERE itemno = 'VESSEL_TYPE'),
ch AS (SELECT value, title FROM code_master WHERE itemno = 'CHARTERER'),
sy AS (SELECT value, title FROM code_master WHERE itemno = 'SHIPYARD'),
sm AS (SELECT value, title FROM code_master WHERE itemno = 'SHIP_MANAGEMENT_COMPANY'),
mm AS (SELECT value, title FROM code_master WHERE itemno = 'ME_MAKER'),
oc AS (SELECT value, title FROM code_master WHERE itemno = 'OWNED_CHARTERED')
SELECT r.imono, v.vesselname, vt.title AS VesselKind, sy.title AS Shipyard, oc.title AS OwnedChartered,
       ch.title AS Charterer, v.deldate AS DeliveryDate, sm.title AS ShipManagement, mm.title AS ME_Name,
       v.metype AS ME_Type, r.reporttime, r.spantime, r.spantype, r.eventid, e.aveoutput, f.qa AS FeedRate
FROM reports r
LEFT JOIN engine_info e ON e.eventid = r.eventid
LEFT JOIN feed_rate f ON f.imono = r.imono AND f.reporttime = r.reporttime
LEFT JOIN vessel_info v ON v.imono = r.imono
LEFT JOIN vt ON vt.value = v.typeofvessel
LEFT JOIN ch ON ch.value = v.charterer
LEFT JOIN sy ON sy.value = v.shipyard
LEFT JOIN sm ON sm.value = v.shipmanagement
LEFT JOIN mm ON mm.value = v.mename
LEFT JOIN oc ON oc.value = v.ownership
),
hist AS (
    SELECT *, lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid ASC NULLS LAST, aveoutput ASC NULLS LAST, FeedRate ASC NULLS LAST, vesselname ASC NULLS LAST, VesselKind ASC NULLS LAST, Shipyard ASC NULLS LAST, OwnedChartered ASC NULLS LAST, Charterer ASC NULLS LAST, DeliveryDate ASC NULLS LAST, ShipManagement ASC NULLS LAST, ME_Name ASC NULLS LAST, ME_Type ASC NULLS LAST) AS LastSpanType
    FROM enriched WHERE imono IS NOT NULL AND reporttime < TIMESTAMP '2026-12-30 00:00:00'
),
inc AS (
    SELECT *, lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid ASC NULLS LAST, aveoutput ASC NULLS LAST, FeedRate ASC NULLS LAST, vesselname ASC NULLS LAST, VesselKind ASC NULLS LAST, Shipyard ASC NULLS LAST, OwnedChartered ASC NULLS LAST, Charterer ASC NULLS LAST, DeliveryDate ASC NULLS LAST, ShipManagement ASC NULLS LAST, ME_Name ASC NULLS LAST, ME_Type ASC NULLS LAST) AS LastSpanType
    FROM enriched WHERE imono IS NOT NULL AND reporttime >= TIMESTAMP '2026-12-28 00:00:00'
),
cut AS (SELECT min(reporttime) AS c FROM inc),
merged AS (
    SELECT hist.* FROM hist, cut WHERE cut.c IS NULL OR hist.reporttime < cut.c
    UNION ALL
    SELECT * FROM inc
),
hours AS (
    SELECT *, CASE WHEN LastSpanType = 3 AND spantime IS NOT NULL THEN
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
SELECT imono, vesselname, VesselKind, Shipyard, OwnedChartered, Charterer, DeliveryDate, ShipManagement,
       ME_Name, ME_Type, reporttime, spantime, spantype, eventid, aveoutput, FeedRate,
       LastSpanType::INTEGER AS LastSpanType, PropHours, secs::DOUBLE / 3600 AS NewPropHours,
       (sum(secs) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid ASC NULLS LAST, aveoutput ASC NULLS LAST, FeedRate ASC NULLS LAST, vesselname ASC NULLS LAST, VesselKind ASC NULLS LAST, Shipyard ASC NULLS LAST, OwnedChartered ASC NULLS LAST, Charterer ASC NULLS LAST, DeliveryDate ASC NULLS LAST, ShipManagement ASC NULLS LAST, ME_Name ASC NULLS LAST, ME_Type ASC NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 3600 AS CumuPropHours
FROM hours
