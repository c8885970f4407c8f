-- Per voyage: distinct events, rows, boiler rows, boiler rate and event time span.
SELECT voyage_id, count(DISTINCT event_id) AS events, count(*) AS rows,
       count(*) FILTER (WHERE machine_id = 6) AS boiler_rows,
       avg(oil_consumption_rate) FILTER (WHERE machine_id = 6) AS avg_boiler_rate,
       min((coalesce(try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC')) AS first_event, max((coalesce(try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC')) AS last_event
FROM consumption_events WHERE voyage_id IS NOT NULL
GROUP BY voyage_id
