-- Boiler rows, mean and maximum rate per vessel and event day.
WITH boiler AS (
    SELECT event_id, voyage_id, voyage_no, vessel_id, vessel_name,
           regexp_replace(imo_no, '\.0$', '') AS imo_no, division_name, event_name,
           (coalesce(try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC') AS event_datetime,
           strftime(coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE, '%d-%m-%Y') AS event_date,
           span_name, (coalesce(try_strptime(span_time, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(span_time, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC') AS span_time, span_time2, is_wind_direction_na, is_swell_direction_na,
           seawater_temperature,
           CASE WHEN is_dg1_used IS NULL THEN 0 WHEN is_dg1_used IN ('TRUE', 'True') THEN 1 WHEN is_dg1_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg1_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg1_used AS DOUBLE) = 0 THEN 0 END::INTEGER AS is_dg1_used,
           CASE WHEN is_dg2_used IS NULL THEN 0 WHEN is_dg2_used IN ('TRUE', 'True') THEN 1 WHEN is_dg2_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg2_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg2_used AS DOUBLE) = 0 THEN 0 END::INTEGER AS is_dg2_used,
           CASE WHEN is_dg3_used IS NULL THEN 0 WHEN is_dg3_used IN ('TRUE', 'True') THEN 1 WHEN is_dg3_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg3_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg3_used AS DOUBLE) = 0 THEN 0 END::INTEGER AS is_dg3_used,
           CASE WHEN is_dg4_used IS NULL THEN 0 WHEN is_dg4_used IN ('TRUE', 'True') THEN 1 WHEN is_dg4_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg4_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg4_used AS DOUBLE) = 0 THEN 0 END::INTEGER AS is_dg4_used,
           CASE WHEN is_dg5_used IS NULL THEN 0 WHEN is_dg5_used IN ('TRUE', 'True') THEN 1 WHEN is_dg5_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg5_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg5_used AS DOUBLE) = 0 THEN 0 END::INTEGER AS is_dg5_used,
           CASE WHEN is_dg6_used IS NULL THEN 0 WHEN is_dg6_used IN ('TRUE', 'True') THEN 1 WHEN is_dg6_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg6_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg6_used AS DOUBLE) = 0 THEN 0 END::INTEGER AS is_dg6_used,
           machine_id, machine_name, ave_output, oil_name, oil_consumption_rate, drop_date,
           split_part(span_time2, ' ', 1) AS SpanTime3
    FROM consumption_events
    WHERE span_name = 'Propelling' AND machine_id = 6
)
SELECT imo_no, event_date, count(*) AS rows, avg(oil_consumption_rate) AS avg_rate,
       max(oil_consumption_rate) AS max_rate
FROM boiler WHERE imo_no IS NOT NULL AND event_date IS NOT NULL
GROUP BY imo_no, event_date
