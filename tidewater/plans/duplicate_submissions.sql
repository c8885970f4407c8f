-- Reports entered several times with the same vessel, time, type and span values.
SELECT imono, reporttime, eventtype, spantype, spantime, count(*) AS copies, min(eventid) AS first_eventid,
       max(eventid) AS last_eventid
FROM noon_reports WHERE imono IS NOT NULL AND reporttime IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
