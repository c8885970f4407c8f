-- Rows holding a value the typed boiler history cannot accept, per column.
SELECT 'voyage_id' AS column_name, count(*) FILTER (WHERE voyage_id IS NULL) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'vessel_id' AS column_name, count(*) FILTER (WHERE vessel_id IS NULL) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'machine_id' AS column_name, count(*) FILTER (WHERE machine_id IS NULL) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'event_datetime' AS column_name, count(*) FILTER (WHERE (event_datetime IS NOT NULL AND (coalesce(try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC') IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'span_time' AS column_name, count(*) FILTER (WHERE (span_time IS NOT NULL AND (coalesce(try_strptime(span_time, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(span_time, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC') IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'event_date' AS column_name, count(*) FILTER (WHERE (event_date IS NOT NULL AND coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'is_dg1_used' AS column_name, count(*) FILTER (WHERE (is_dg1_used IS NOT NULL AND CASE WHEN is_dg1_used IS NULL THEN 0 WHEN is_dg1_used IN ('TRUE', 'True') THEN 1 WHEN is_dg1_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg1_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg1_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'is_dg2_used' AS column_name, count(*) FILTER (WHERE (is_dg2_used IS NOT NULL AND CASE WHEN is_dg2_used IS NULL THEN 0 WHEN is_dg2_used IN ('TRUE', 'True') THEN 1 WHEN is_dg2_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg2_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg2_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'is_dg3_used' AS column_name, count(*) FILTER (WHERE (is_dg3_used IS NOT NULL AND CASE WHEN is_dg3_used IS NULL THEN 0 WHEN is_dg3_used IN ('TRUE', 'True') THEN 1 WHEN is_dg3_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg3_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg3_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'is_dg4_used' AS column_name, count(*) FILTER (WHERE (is_dg4_used IS NOT NULL AND CASE WHEN is_dg4_used IS NULL THEN 0 WHEN is_dg4_used IN ('TRUE', 'True') THEN 1 WHEN is_dg4_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg4_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg4_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'is_dg5_used' AS column_name, count(*) FILTER (WHERE (is_dg5_used IS NOT NULL AND CASE WHEN is_dg5_used IS NULL THEN 0 WHEN is_dg5_used IN ('TRUE', 'True') THEN 1 WHEN is_dg5_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg5_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg5_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL)) AS bad_rows FROM consumption_events
UNION ALL
SELECT 'is_dg6_used' AS column_name, count(*) FILTER (WHERE (is_dg6_used IS NOT NULL AND CASE WHEN is_dg6_used IS NULL THEN 0 WHEN is_dg6_used IN ('TRUE', 'True') THEN 1 WHEN is_dg6_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg6_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg6_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL)) AS bad_rows FROM consumption_events
