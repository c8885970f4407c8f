-- Mean engine output per vessel and day at sea.
SELECT r.imono, r.reporttime::DATE AS report_date, avg(e.aveoutput) AS avg_output, count(e.aveoutput) AS readings
FROM noon_reports r JOIN engine_info e USING (eventid)
WHERE r.eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND r.reporttime IS NOT NULL AND r.spantype = 3
GROUP BY 1, 2 HAVING count(e.aveoutput) > 0
