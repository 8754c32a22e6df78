-- Pupil statistics over each trial's last 200 on-screen fixation rows.
-- builds on: on_screen_fixation
SELECT
    session_id,
    trial,
    avg(comb_pupil_size) AS fix_mean_comb_pupil_size,
    median(comb_pupil_size) AS fix_median_comb_pupil_size,
    min(comb_pupil_size) AS fix_min_comb_pupil_size,
    max(comb_pupil_size) AS fix_max_comb_pupil_size,
    stddev_samp(comb_pupil_size) AS fix_sd_comb_pupil_size,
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
    max(place_among_all) - 200 AS missing_samples
FROM on_screen_fixation
WHERE place <= 200
GROUP BY ALL
