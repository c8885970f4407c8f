-- One report per vessel, time and type: the latest written, ties to the greatest event id.
SELECT eventid, imono, eventtype, reporttime, spantime, spantype, updatedtime FROM (
    SELECT *, row_number() OVER (PARTITION BY imono, reporttime, eventtype ORDER BY updatedtime DESC, eventid DESC) AS rn
    FROM noon_reports WHERE imono IS NOT NULL AND reporttime IS NOT NULL
) WHERE rn = 1
