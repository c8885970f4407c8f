-- Active voyages without any consumption event, dated the day before the run (2027-01-01).
SELECT voyage_id, voyage_no, status, vessel_name, DATE '2026-12-31' AS Date
FROM active_voyages a
WHERE NOT EXISTS (SELECT 1 FROM consumption_events e WHERE e.voyage_id = a.voyage_id)
