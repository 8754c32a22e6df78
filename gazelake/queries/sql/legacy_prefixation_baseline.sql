-- Pupil statistics over the tracked ones of the last 200 rows before each fixation.
-- builds on: legacy_prepare_samples
WITH screens AS (
    SELECT * REPLACE (if(block = 'instructions', 0, trial + 1) AS trial)
    FROM legacy_prepare_samples
    WHERE block IN ('instructions', 'texttime')
)
SELECT
    session_id,
    trial,
    avg(average_pupil_size) AS pf_mean_average_pupil_size,
    median(average_pupil_size) AS pf_median_average_pupil_size,
    min(average_pupil_size) AS pf_min_average_pupil_size,
    max(average_pupil_size) AS pf_max_average_pupil_size,
    stddev_samp(average_pupil_size) AS pf_sd_average_pupil_size,
    avg(left_pupil_size) AS pf_mean_left_pupil_size,
    median(left_pupil_size) AS pf_median_left_pupil_size,
    min(left_pupil_size) AS pf_min_left_pupil_size,
    max(left_pupil_size) AS pf_max_left_pupil_size,
    stddev_samp(left_pupil_size) AS pf_sd_left_pupil_size,
    avg(right_pupil_size) AS pf_mean_right_pupil_size,
    median(right_pupil_size) AS pf_median_right_pupil_size,
    min(right_pupil_size) AS pf_min_right_pupil_size,
    max(right_pupil_size) AS pf_max_right_pupil_size,
    stddev_samp(right_pupil_size) AS pf_sd_right_pupil_size,
    count(average_pupil_size) AS pf_n
FROM (
    SELECT * FROM screens
    QUALIFY trial < max(trial) OVER (PARTITION BY session_id)
        AND row_number() OVER (PARTITION BY session_id, trial ORDER BY timestamp_ms DESC) <= 200
)
WHERE average_gaze_x IS NOT NULL
GROUP BY ALL
