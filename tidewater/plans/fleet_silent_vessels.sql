-- Fleet vessels with no consumption row at all (IMO numbers trimmed, '.0' removed).
WITH f AS (
    SELECT regexp_replace(trim(IMONo), '\.0$', '') AS IMONo, VesselName, Division FROM fleet WHERE IMONo IS NOT NULL
),
seen AS (SELECT DISTINCT regexp_replace(trim(imo_no), '\.0$', '') AS imo FROM consumption_events WHERE imo_no IS NOT NULL)
SELECT IMONo, min(VesselName) AS VesselName, min(Division) AS Division
FROM f WHERE IMONo NOT IN (SELECT imo FROM seen)
GROUP BY IMONo
