-- Unbroken runs of reports at sea: numbers of a vessel's reports minus those at sea stay equal within a run.
WITH hours AS (
    SELECT *, row_number() OVER (PARTITION BY imono ORDER BY reporttime NULLS LAST, eventid) AS k FROM {propelling_hours_full}
),
sea AS (SELECT *, k - row_number() OVER (PARTITION BY imono ORDER BY k) AS run FROM hours WHERE spantype = 3),
runs AS (
    SELECT imono, first(eventid ORDER BY k) AS start_eventid, first(reporttime ORDER BY k) AS start_time,
           max(k) + 1 AS closing, count(*) AS reports, sum(NewPropHours) AS hours
    FROM sea GROUP BY imono, run
)
SELECT r.imono, start_eventid, start_time, c.reporttime AS end_time, reports, r.hours + coalesce(c.NewPropHours, 0) AS prop_hours
FROM runs r LEFT JOIN hours c ON c.imono = r.imono AND c.k = r.closing
