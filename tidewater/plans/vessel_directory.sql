-- The vessel registry with its six codes decoded, one row per combination of matching titles.
WITH vt AS (SELECT value, title FROM code_master WHERE itemno = 'VESSEL_TYPE'),
ch AS (SELECT value, title FROM code_master WHERE itemno = 'CHARTERER'),
sy AS (SELECT value, title FROM code_master WHERE itemno = 'SHIPYARD'),
sm AS (SELECT value, title FROM code_master WHERE itemno = 'SHIP_MANAGEMENT_COMPANY'),
mm AS (SELECT value, title FROM code_master WHERE itemno = 'ME_MAKER'),
oc AS (SELECT value, title FROM code_master WHERE itemno = 'OWNED_CHARTERED')
SELECT v.imono, v.vesselname, v.deldate AS DeliveryDate, v.metype AS ME_Type, vt.title AS VesselKind,
       ch.title AS Charterer, sy.title AS Shipyard, sm.title AS ShipManagement, mm.title AS ME_Name,
       oc.title AS OwnedChartered
FROM vessel_info v
LEFT JOIN vt ON vt.value = v.typeofvessel
LEFT JOIN ch ON ch.value = v.charterer
LEFT JOIN sy ON sy.value = v.shipyard
LEFT JOIN sm ON sm.value = v.shipmanagement
LEFT JOIN mm ON mm.value = v.mename
LEFT JOIN oc ON oc.value = v.ownership
