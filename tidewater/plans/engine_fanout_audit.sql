-- Events with more than one engine reading.
SELECT eventid, count(*) AS engine_rows, eventid IN (SELECT eventid FROM noon_reports) AS in_reports
FROM engine_info GROUP BY eventid HAVING count(*) > 1
