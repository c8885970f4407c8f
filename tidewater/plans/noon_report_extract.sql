-- Cylinder-oil extract for run date 2026-12-31: kept event types from 2026-12-28 on,
-- left-joined to engine output, the exact-time feed rate, the registry and six code titles.
WITH reports AS (
    SELECT * FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND reporttime >= TIMESTAMP '2026-12-28 00:00:00'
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
