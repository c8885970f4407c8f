-- Reporting vessels the registry does not know.
SELECT imono, count(*) AS reports, min(reporttime) AS first_report, max(reporttime) AS last_report
FROM noon_reports WHERE imono IS NOT NULL AND imono NOT IN (SELECT imono FROM vessel_info WHERE imono IS NOT NULL)
GROUP BY imono
