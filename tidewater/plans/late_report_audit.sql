-- Reports written three or more days after their report day.
SELECT eventid, imono, reporttime, updatedtime, (updatedtime::DATE - reporttime::DATE)::INTEGER AS days_late
FROM noon_reports
WHERE eventtype IN ('5', '6', '10', '13', '16') AND reporttime IS NOT NULL
  AND updatedtime::DATE - reporttime::DATE >= 3
