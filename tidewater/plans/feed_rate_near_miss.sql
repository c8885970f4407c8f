-- Reports without an exact-time feed reading but with one within 120 seconds.
WITH r AS (SELECT eventid, imono, reporttime FROM noon_reports WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND reporttime IS NOT NULL),
pairs AS (
    SELECT r.eventid, r.imono, r.reporttime, f.reporttime AS nearest_time, f.qa,
           abs(epoch_us(f.reporttime) - epoch_us(r.reporttime)) AS gap_us
    FROM r JOIN feed_rate f ON f.imono = r.imono
     AND f.reporttime BETWEEN r.reporttime - INTERVAL 120 SECOND AND r.reporttime + INTERVAL 120 SECOND
),
best AS (
    SELECT eventid, imono, reporttime, min(gap_us) AS gap_us FROM pairs GROUP BY ALL HAVING min(gap_us) > 0
),
at_best AS (
    SELECT b.eventid, b.imono, b.reporttime, min(p.nearest_time) AS nearest_time, b.gap_us
    FROM best b JOIN pairs p ON p.eventid = b.eventid AND p.gap_us = b.gap_us GROUP BY ALL
)
SELECT a.eventid, a.imono, a.reporttime, a.nearest_time, (a.gap_us // 1000000)::BIGINT AS gap_seconds, min(p.qa) AS qa
FROM at_best a JOIN pairs p ON p.eventid = a.eventid AND p.nearest_time = a.nearest_time
GROUP BY ALL
