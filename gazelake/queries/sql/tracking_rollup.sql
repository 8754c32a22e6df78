-- Tracking by site and cohort, with subtotals.
-- builds on: quality_report
SELECT
    CASE grouping(site, cohort) WHEN 0 THEN 'site_cohort' WHEN 1 THEN 'site' WHEN 2 THEN 'cohort' ELSE 'all' END AS level,
    site,
    cohort,
    count(*) AS session_count,
    sum(q.n)::BIGINT AS n,
    sum(q.tracked)::BIGINT AS tracked,
    round_even(10000 * sum(q.tracked) / nullif(sum(q.n), 0), 0) / 100 AS perc,
    min(q.perc) AS worst_perc,
    first(session_id ORDER BY q.perc, session_id) AS worst_session_id
FROM quality_report q
LEFT JOIN recordings USING (session_id)
LEFT JOIN participants USING (participant_id)
WHERE q.n > 0
GROUP BY CUBE (site, cohort)
HAVING count(*) > 0
