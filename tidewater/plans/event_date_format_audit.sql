-- Spellings of the event date per drop.
SELECT drop_date,
       CASE WHEN regexp_full_match(event_date, '\d{2}-\d{2}-\d{4}') AND try_strptime(event_date, '%d-%m-%Y') IS NOT NULL THEN 'dd-MM-yyyy'
            WHEN regexp_full_match(event_date, '\d{4}-\d{1,2}-\d{1,2}') AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN regexp_full_match(event_date, '\d{1,2}-\d{1,2}-\d{4}') AND try_strptime(event_date, '%d-%m-%Y') IS NOT NULL THEN 'd-M-yyyy'
            ELSE 'invalid' END AS format,
       count(*) AS rows
FROM consumption_events GROUP BY ALL
