-- Interpolated quartiles, whiskers and outlier counts.
-- builds on: boxed_sizes
SELECT
    session_id,
    measure,
    eye,
    count(size) AS n,
    sum((size > upper + reach)::INT)::BIGINT AS pos,
    sum((size < lower - reach)::INT)::BIGINT AS neg,
    min(size) FILTER (size >= lower - reach) AS min,
    lower,
    median(size) AS med,
    upper,
    max(size) FILTER (size <= upper + reach) AS max
FROM (
    SELECT
        *,
        quantile_cont(size, 0.25) OVER box AS lower,
        quantile_cont(size, 0.75) OVER box AS upper,
        1.5 * (upper - lower) AS reach
    FROM boxed_sizes
    WHERE is_taken
    WINDOW box AS (PARTITION BY session_id, measure, eye)
)
GROUP BY ALL
