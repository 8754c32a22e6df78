-- Runs of resting gaze during each stimulus.
-- builds on: combine_recording
WITH linked AS (
    SELECT *, lag(is_resting) OVER in_trial AND timestamp_ms - lag(timestamp_ms) OVER in_trial <= 10 AS continues
    FROM (
        SELECT DISTINCT
            session_id, trial, timestamp_ms, comb_gaze_x, comb_gaze_y,
            comb_gaze_x + comb_gaze_y IS NOT NULL AND (comb_in_saccade OR comb_in_blink) IS NOT TRUE AS is_resting
        FROM combine_recording
        WHERE block = 'stimulus'
    )
    WINDOW in_trial AS (PARTITION BY session_id, trial ORDER BY timestamp_ms)
),
runs AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY session_id, trial ORDER BY timestamp_ms) AS run
    FROM linked
    WHERE is_resting
)
SELECT
    session_id,
    trial,
    (row_number() OVER (PARTITION BY session_id, trial ORDER BY run))::INT AS dwell_no,
    min(timestamp_ms) AS start_ms,
    max(timestamp_ms) AS end_ms,
    count(*) AS samples,
    avg(comb_gaze_x) AS mean_x,
    avg(comb_gaze_y) AS mean_y
FROM runs
GROUP BY session_id, trial, run
HAVING end_ms - start_ms >= 60
