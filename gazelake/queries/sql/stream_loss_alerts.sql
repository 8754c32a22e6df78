-- The alerts once all samples have arrived.
-- builds on: clean_samples
SELECT session_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS lost_samples
FROM (
    SELECT *, count(*) FILTER (step > 50) OVER (PARTITION BY session_id ORDER BY timestamp_ms) AS stretch
    FROM (
        SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY session_id ORDER BY timestamp_ms) AS step
        FROM clean_samples
        WHERE comb_gaze_x + comb_gaze_y IS NULL
    )
)
GROUP BY session_id, stretch
HAVING end_ms - start_ms >= 300
