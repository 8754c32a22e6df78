-- The spread and the trend of each session's baselines.
-- builds on: fixation_baseline
SELECT
    session_id,
    count(*) AS trials,
    avg(fix_median_comb_pupil_size) AS mean_baseline,
    stddev_samp(fix_median_comb_pupil_size) AS sd_baseline,
    first(fix_median_comb_pupil_size ORDER BY trial) AS first_baseline,
    last(fix_median_comb_pupil_size ORDER BY trial) AS last_baseline,
    if(count(*) > 1, regr_slope(fix_median_comb_pupil_size, trial), NULL) AS slope
FROM fixation_baseline
WHERE fix_median_comb_pupil_size IS NOT NULL
GROUP BY session_id
