-- Pupil statistics over the tracked ones of the last 100 fixation rows.
-- builds on: legacy_prepare_samples
SELECT
    session_id,
    trial,
    avg(average_pupil_size) AS fix_mean_average_pupil_size,
    median(average_pupil_size) AS fix_median_average_pupil_size,
    min(average_pupil_size) AS fix_min_average_pupil_size,
    max(average_pupil_size) AS fix_max_average_pupil_size,
    stddev_samp(average_pupil_size) AS fix_sd_average_pupil_size,
    avg(left_pupil_size) AS fix_mean_left_pupil_size,
    median(left_pupil_size) AS fix_median_left_pupil_size,
    min(left_pupil_size) AS fix_min_left_pupil_size,
    max(left_pupil_size) AS fix_max_left_pupil_size,
    stddev_samp(left_pupil_size) AS fix_sd_left_pupil_size,
    avg(right_pupil_size) AS fix_mean_right_pupil_size,
    median(right_pupil_size) AS fix_median_right_pupil_size,
    min(right_pupil_size) AS fix_min_right_pupil_size,
    max(right_pupil_size) AS fix_max_right_pupil_size,
    stddev_samp(right_pupil_size) AS fix_sd_right_pupil_size,
    count(average_pupil_size) AS fix_n
FROM (
    SELECT * FROM legacy_prepare_samples
    WHERE block = 'fixationtime'
    QUALIFY row_number() OVER (PARTITION BY session_id, trial ORDER BY timestamp_ms DESC) <= 100
)
WHERE average_gaze_x IS NOT NULL
GROUP BY ALL
