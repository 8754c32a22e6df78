-- Size, time span and pupil statistics of every block.
-- builds on: combine_recording
SELECT
    session_id,
    trial,
    block,
    count(*) AS n,
    min(timestamp_ms) AS first_ms,
    max(timestamp_ms) AS last_ms,
    avg(comb_pupil_size) AS block_mean_comb_pupil_size,
    median(comb_pupil_size) AS block_median_comb_pupil_size,
    min(comb_pupil_size) AS block_min_comb_pupil_size,
    max(comb_pupil_size) AS block_max_comb_pupil_size,
    stddev_samp(comb_pupil_size) AS block_sd_comb_pupil_size,
    avg(left_pupil_size) AS block_mean_left_pupil_size,
    median(left_pupil_size) AS block_median_left_pupil_size,
    min(left_pupil_size) AS block_min_left_pupil_size,
    max(left_pupil_size) AS block_max_left_pupil_size,
    stddev_samp(left_pupil_size) AS block_sd_left_pupil_size,
    avg(right_pupil_size) AS block_mean_right_pupil_size,
    median(right_pupil_size) AS block_median_right_pupil_size,
    min(right_pupil_size) AS block_min_right_pupil_size,
    max(right_pupil_size) AS block_max_right_pupil_size,
    stddev_samp(right_pupil_size) AS block_sd_right_pupil_size
FROM combine_recording
GROUP BY ALL
