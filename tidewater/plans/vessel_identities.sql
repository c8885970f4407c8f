-- One identity per vessel: each vessel id of the feed belongs to the number that most of its rows carry.
WITH feed AS (
    SELECT vessel_id, trim(regexp_replace(upper(vessel_name), '\s+', ' ', 'g')) AS name,
           CASE WHEN regexp_matches(regexp_replace(trim(imo_no), '\.0$', ''), '^[0-9]+$') THEN regexp_replace(trim(imo_no), '\.0$', '')::BIGINT END AS number
    FROM consumption_events WHERE vessel_id IS NOT NULL
),
votes AS (SELECT vessel_id, number, count(*) AS n FROM feed WHERE number IS NOT NULL GROUP BY ALL),
owners AS (SELECT vessel_id, number AS imono FROM votes QUALIFY row_number() OVER (PARTITION BY vessel_id ORDER BY n DESC, number) = 1),
known AS (
    SELECT imono, name, vessel_id, false AS registry, false AS listed, number IS DISTINCT FROM imono AS mend FROM feed JOIN owners USING (vessel_id)
    UNION ALL
    SELECT imono, trim(regexp_replace(upper(vesselname), '\s+', ' ', 'g')), NULL, true, false, false FROM vessel_info
    UNION ALL
    SELECT CASE WHEN regexp_matches(regexp_replace(trim(IMONo), '\.0$', ''), '^[0-9]+$') THEN regexp_replace(trim(IMONo), '\.0$', '')::BIGINT END,
           trim(regexp_replace(upper(VesselName), '\s+', ' ', 'g')), NULL, false, true, false FROM fleet
)
SELECT imono, list_sort(list(DISTINCT name)) AS names, coalesce(list_sort(list(DISTINCT vessel_id) FILTER (WHERE vessel_id IS NOT NULL)), []) AS vessel_ids,
       bool_or(registry) AS in_registry, bool_or(listed) AS in_fleet, count(*) FILTER (WHERE mend) AS mended_rows
FROM known WHERE imono IS NOT NULL GROUP BY imono
