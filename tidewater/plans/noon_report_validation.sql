-- Rows of the report table breaking each validation rule.
SELECT * FROM (
    SELECT count(*) FILTER (WHERE imono IS NULL) AS imono_null,
           count(*) FILTER (WHERE reporttime IS NULL) AS reporttime_null,
           count(*) FILTER (WHERE spantime IS NULL) AS spantime_null,
           count(*) FILTER (WHERE spantype IS NULL) AS spantype_null,
           count(*) FILTER (WHERE spantype IS NOT NULL AND spantype NOT IN (1, 2, 3, 4)) AS spantype_unknown,
           count(*) FILTER (WHERE NOT regexp_full_match(eventtype, '[0-9]+')) AS eventtype_not_numeric,
           count(*) FILTER (WHERE updatedtime < reporttime) AS updated_before_report
    FROM noon_reports
) UNPIVOT (rows FOR rule IN (imono_null, reporttime_null, spantime_null, spantype_null, spantype_unknown,
                              eventtype_not_numeric, updated_before_report))

