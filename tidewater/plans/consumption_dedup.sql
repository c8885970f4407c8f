-- Distinct rows of the consumption feed.
SELECT DISTINCT * FROM consumption_events
