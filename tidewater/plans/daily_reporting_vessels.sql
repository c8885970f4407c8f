-- Distinct vessels and reports per day of kept reports.
SELECT reporttime::DATE AS report_date, count(DISTINCT imono) AS vessels, count(*) AS reports
FROM noon_reports WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND reporttime IS NOT NULL GROUP BY 1
