-- The latest feed-rate reading at or before each report.
WITH readings AS (
    SELECT imono, reporttime AS reading_time, min(qa) AS FeedRate FROM feed_rate WHERE qa IS NOT NULL GROUP BY ALL
),
reports AS (
    SELECT eventid, imono, reporttime FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND reporttime IS NOT NULL
)
SELECT eventid, r.imono, r.reporttime, reading_time, FeedRate,
       date_diff('microsecond', reading_time, r.reporttime) // 1000000 AS age_seconds
FROM reports r ASOF LEFT JOIN readings f ON r.imono = f.imono AND r.reporttime >= f.reading_time
