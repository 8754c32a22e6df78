-- Tukey's five numbers and the outlier counts.
-- builds on: boxed_sizes
WITH hinges AS (
    SELECT
        *,
        (n + 3) // 2 / 2 AS h,
        (sorted[floor(h)::BIGINT] + sorted[ceil(h)::BIGINT]) / 2 AS lower,
        (sorted[floor(n + 1 - h)::BIGINT] + sorted[ceil(n + 1 - h)::BIGINT]) / 2 AS upper
    FROM (
        SELECT
            session_id, measure, eye,
            count(size) AS n,
            count(size) = count(*) AS is_complete,
            median(size) AS med,
            list(size ORDER BY size) FILTER (size IS NOT NULL) AS sorted
        FROM boxed_sizes
        WHERE is_taken
        GROUP BY ALL
    )
),
whiskers AS (
    SELECT *, inliers[1] AS min, inliers[-1] AS max FROM (
        SELECT
            *,
            [v FOR v IN sorted IF v BETWEEN lower - 1.5 * (upper - lower) AND upper + 1.5 * (upper - lower)] AS inliers
        FROM hinges
    )
)
SELECT
    session_id, measure, eye, n,
    if(is_complete, len([v FOR v IN sorted IF v > max]), NULL) AS pos,
    if(is_complete, len([v FOR v IN sorted IF v < min]), NULL) AS neg,
    min, lower, med, upper, max
FROM whiskers
