-- The usual step between samples, and the gaps.
-- builds on: clean_samples
WITH steps AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY session_id ORDER BY timestamp_ms) AS step
    FROM clean_samples
),
periods AS (
    SELECT session_id, step AS period_ms FROM steps
    WHERE step IS NOT NULL
    GROUP BY session_id, step
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, step) = 1
)
SELECT
    session_id,
    count(*) AS samples,
    min(timestamp_ms) AS first_ms,
    max(timestamp_ms) AS last_ms,
    period_ms,
    max(step) AS longest_step_ms,
    count(*) FILTER (step > period_ms) AS gaps,
    sum(if(step > period_ms, step - period_ms, 0))::BIGINT AS gap_ms,
    period_ms * sample_rate_hz = 1000 AS rate_agrees
FROM steps
LEFT JOIN periods USING (session_id)
LEFT JOIN recordings USING (session_id)
GROUP BY session_id, period_ms, sample_rate_hz
