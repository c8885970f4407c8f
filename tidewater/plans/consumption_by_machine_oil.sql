-- Rows, rated rows and mean rate per division, machine and oil over the whole feed.
SELECT division_name, machine_id, oil_name, count(*) AS rows, count(oil_consumption_rate) AS rated_rows,
       avg(oil_consumption_rate) AS avg_rate
FROM consumption_events
GROUP BY ALL
