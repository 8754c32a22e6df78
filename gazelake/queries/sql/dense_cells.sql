-- The cells that hold at least a thousandth of their map, with their pupil statistics.
-- builds on: binned_gaze
SELECT
    grid, session_id, eye, cell_id, hex_x, hex_y,
    count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY grid, session_id, eye) AS hex_ncount,
    if(count(pupil_size) = count(*), median(pupil_size), NULL) AS pupil_med,
    if(count(pupil_size) = count(*), stddev_samp(pupil_size), NULL) AS pupil_sd,
    median(med_norm) AS norm_med,
    stddev_samp(med_norm) AS norm_sd
FROM binned_gaze
GROUP BY grid, session_id, eye, cell_id, hex_x, hex_y
QUALIFY hex_ncount >= 0.001
