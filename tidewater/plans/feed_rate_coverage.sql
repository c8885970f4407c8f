-- Share of at-sea reports per vessel with an exact-time feed reading.
SELECT r.imono, count(*) AS sea_reports,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM feed_rate f WHERE f.imono = r.imono AND f.reporttime = r.reporttime)) AS matched,
       matched / sea_reports AS share
FROM noon_reports r WHERE r.eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND r.reporttime IS NOT NULL AND r.spantype = 3 GROUP BY r.imono
