-- Distinct voyage and vessel identities of the consumption feed.
SELECT DISTINCT voyage_id, voyage_no, vessel_id, vessel_name FROM consumption_events
