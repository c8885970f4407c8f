-- Vessel codes the dictionary cannot decode, per domain and code.
WITH codes AS (
    SELECT 'VESSEL_TYPE' AS domain, typeofvessel AS code FROM vessel_info
    UNION ALL
    SELECT 'CHARTERER' AS domain, charterer AS code FROM vessel_info
    UNION ALL
    SELECT 'SHIPYARD' AS domain, shipyard AS code FROM vessel_info
    UNION ALL
    SELECT 'SHIP_MANAGEMENT_COMPANY' AS domain, shipmanagement AS code FROM vessel_info
    UNION ALL
    SELECT 'ME_MAKER' AS domain, mename AS code FROM vessel_info
    UNION ALL
    SELECT 'OWNED_CHARTERED' AS domain, ownership AS code FROM vessel_info
)
SELECT domain, code, count(*) AS vessels FROM codes c
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_master m WHERE m.itemno = c.domain AND m.value = c.code)
GROUP BY ALL
