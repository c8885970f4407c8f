-- Longest silence between consecutive distinct report times per vessel.
WITH t AS (SELECT DISTINCT imono, reporttime FROM noon_reports WHERE imono IS NOT NULL AND reporttime IS NOT NULL),
g AS (SELECT imono, reporttime, lag(reporttime) OVER (PARTITION BY imono ORDER BY reporttime) AS prev FROM t),
m AS (SELECT imono, count(*) AS reports, max(epoch_us(reporttime) - epoch_us(prev)) AS gap FROM g GROUP BY imono)
SELECT m.imono, m.reports, m.gap / 3.6e9 AS max_gap_hours,
       (SELECT min(prev) FROM g WHERE g.imono = m.imono AND epoch_us(g.reporttime) - epoch_us(g.prev) = m.gap) AS gap_start
FROM m WHERE m.reports >= 2
