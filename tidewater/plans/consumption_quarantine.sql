-- Feed rows with at least one bad value, with the bad columns named.
WITH marked AS (
    SELECT *, concat_ws(',', CASE WHEN voyage_id IS NULL THEN 'voyage_id' END,
        CASE WHEN vessel_id IS NULL THEN 'vessel_id' END,
        CASE WHEN (event_datetime IS NOT NULL AND (coalesce(try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(event_datetime, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC') IS NULL) THEN 'event_datetime' END,
        CASE WHEN (event_date IS NOT NULL AND coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE IS NULL) THEN 'event_date' END,
        CASE WHEN (span_time IS NOT NULL AND (coalesce(try_strptime(span_time, '%Y-%m-%d %H:%M:%S.%n %z')::TIMESTAMPTZ, try_strptime(span_time, '%Y-%m-%d %H:%M:%S %z')) AT TIME ZONE 'UTC') IS NULL) THEN 'span_time' END,
        CASE WHEN (is_dg1_used IS NOT NULL AND CASE WHEN is_dg1_used IS NULL THEN 0 WHEN is_dg1_used IN ('TRUE', 'True') THEN 1 WHEN is_dg1_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg1_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg1_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL) THEN 'is_dg1_used' END,
        CASE WHEN (is_dg2_used IS NOT NULL AND CASE WHEN is_dg2_used IS NULL THEN 0 WHEN is_dg2_used IN ('TRUE', 'True') THEN 1 WHEN is_dg2_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg2_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg2_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL) THEN 'is_dg2_used' END,
        CASE WHEN (is_dg3_used IS NOT NULL AND CASE WHEN is_dg3_used IS NULL THEN 0 WHEN is_dg3_used IN ('TRUE', 'True') THEN 1 WHEN is_dg3_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg3_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg3_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL) THEN 'is_dg3_used' END,
        CASE WHEN (is_dg4_used IS NOT NULL AND CASE WHEN is_dg4_used IS NULL THEN 0 WHEN is_dg4_used IN ('TRUE', 'True') THEN 1 WHEN is_dg4_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg4_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg4_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL) THEN 'is_dg4_used' END,
        CASE WHEN (is_dg5_used IS NOT NULL AND CASE WHEN is_dg5_used IS NULL THEN 0 WHEN is_dg5_used IN ('TRUE', 'True') THEN 1 WHEN is_dg5_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg5_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg5_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL) THEN 'is_dg5_used' END,
        CASE WHEN (is_dg6_used IS NOT NULL AND CASE WHEN is_dg6_used IS NULL THEN 0 WHEN is_dg6_used IN ('TRUE', 'True') THEN 1 WHEN is_dg6_used IN ('FALSE', 'False') THEN 0 WHEN try_cast(is_dg6_used AS DOUBLE) = 1 THEN 1 WHEN try_cast(is_dg6_used AS DOUBLE) = 0 THEN 0 END::INTEGER IS NULL) THEN 'is_dg6_used' END,
        CASE WHEN machine_id IS NULL THEN 'machine_id' END) AS reason
    FROM consumption_events
)
SELECT * FROM marked WHERE reason <> ''
