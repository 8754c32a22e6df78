-- The correlation between each participant's first and second session.
-- builds on: baseline_drift, trial_pupil_response
WITH pairs AS (
    SELECT measure, value, lead(value) OVER visits AS next_value
    FROM (
        SELECT 'baseline' AS measure, session_id, mean_baseline AS value FROM baseline_drift
        UNION ALL
        SELECT 'dilation', session_id, avg(mean_dilation) FROM trial_pupil_response GROUP BY session_id
    )
    JOIN recordings USING (session_id)
    WHERE participant_id IS NOT NULL AND recorded_at IS NOT NULL
    WINDOW visits AS (PARTITION BY measure, participant_id ORDER BY recorded_at, session_id)
    QUALIFY row_number() OVER visits = 1 AND next_value IS NOT NULL
)
SELECT
    measure,
    count(value) AS participant_count,
    avg(value) AS mean_first,
    avg(next_value) AS mean_second,
    if(count(value) >= 3, nullif(corr(value, next_value), 'NaN'), NULL) AS r
FROM (VALUES ('baseline'), ('dilation')) measures (measure)
LEFT JOIN pairs USING (measure)
GROUP BY measure
