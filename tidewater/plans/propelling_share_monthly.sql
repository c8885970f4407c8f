-- Share of each vessel's kept reports made at sea, per month.
SELECT imono, date_trunc('month', reporttime)::DATE AS month, count(*) AS reports,
       count(*) FILTER (WHERE spantype = 3) AS at_sea, count(*) FILTER (WHERE spantype = 3) / count(*) AS share
FROM noon_reports WHERE eventtype IN ('5', '6', '10', '13', '16') AND imono IS NOT NULL AND reporttime IS NOT NULL GROUP BY 1, 2
