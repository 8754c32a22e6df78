-- The pupil sizes beyond 1.5 interquartile ranges.
-- builds on: eye_samples
WITH sizes AS (
    SELECT session_id, eye_label AS eye, timestamp_ms, row_no, trial, pupil_size
    FROM eye_samples
    WHERE block = 'stimulus' AND comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080
)
SELECT sizes.*, if(pupil_size > q3, 'pos', 'neg') AS side, q1, med, q3
FROM sizes
JOIN (
    SELECT
        session_id, eye,
        quantile_cont(pupil_size, 0.25) AS q1, median(pupil_size) AS med, quantile_cont(pupil_size, 0.75) AS q3
    FROM sizes
    GROUP BY ALL
) USING (session_id, eye)
WHERE pupil_size NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
