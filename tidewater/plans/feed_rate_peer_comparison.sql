-- Each vessel's monthly feed rate against the median of vessels with the same engine maker.
WITH lagged AS (
    SELECT eventid, imono, reporttime, spantime,
           lag(spantype) OVER (PARTITION BY imono ORDER BY reporttime ASC NULLS LAST, eventid) AS last_type
    FROM noon_reports
    WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL
),
hours AS (
    SELECT eventid, imono, reporttime,
           CASE WHEN last_type = 3 AND spantime::TIME = TIME '00:00:00' THEN 24::DOUBLE
                WHEN last_type = 3 AND spantime IS NOT NULL
                THEN (hour(spantime) * 3600 + minute(spantime) * 60 + microsecond(spantime)::DOUBLE / 1000000) / 3600
                ELSE 0::DOUBLE END AS hours
    FROM lagged
),
monthly AS (
    SELECT h.imono, date_trunc('month', h.reporttime)::DATE AS month,
           sum(e.aveoutput * h.hours) AS energy_kwh, sum(f.qa * e.aveoutput * h.hours) AS oil_g
    FROM hours h JOIN engine_info e USING (eventid)
    JOIN feed_rate f ON f.imono = h.imono AND f.reporttime = h.reporttime
    WHERE f.qa IS NOT NULL AND e.aveoutput IS NOT NULL
    GROUP BY 1, 2
),
makers AS (
    SELECT DISTINCT v.imono, c.title AS ME_Name
    FROM vessel_info v JOIN code_master c ON c.itemno = 'ME_MAKER' AND c.value = v.mename
),
listed AS (
    SELECT ME_Name, month, imono, energy_kwh, oil_g / energy_kwh AS feed_rate
    FROM monthly JOIN makers USING (imono) WHERE energy_kwh > 0
),
peers AS (
    SELECT ME_Name, month, count(*) AS peers, median(feed_rate) AS peer_rate FROM listed GROUP BY 1, 2
)
SELECT l.ME_Name, l.month, l.imono, l.energy_kwh, l.feed_rate, p.peers, p.peer_rate,
       CASE WHEN p.peer_rate <> 0 THEN l.feed_rate / p.peer_rate END AS ratio
FROM listed l JOIN peers p ON p.ME_Name = l.ME_Name AND p.month = l.month
