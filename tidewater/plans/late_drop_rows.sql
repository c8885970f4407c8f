-- Per drop: rows, rows more than a day older than the drop, rows with an unreadable date.
SELECT drop_date, count(*) AS rows,
       count(*) FILTER (WHERE drop_date - coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE > 1) AS late_rows,
       count(*) FILTER (WHERE coalesce(try_strptime(event_date, '%d-%m-%Y'), try_strptime(event_date, '%Y-%m-%d'))::DATE IS NULL) AS unparsed_rows
FROM consumption_events GROUP BY drop_date
