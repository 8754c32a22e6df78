-- The baselines once all samples have arrived.
-- builds on: align_samples_asof
SELECT
    session_id,
    trial,
    count(*) AS window_n,
    min(timestamp_ms) AS first_ms,
    max(timestamp_ms) AS last_ms,
    avg(comb_pupil_size) AS pupil_mean,
    median(comb_pupil_size) AS pupil_median,
    stddev_samp(comb_pupil_size) AS pupil_sd
FROM (
    SELECT * FROM align_samples_asof
    WHERE block = 'fixation' AND comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080
    QUALIFY row_number() OVER (PARTITION BY session_id, trial ORDER BY timestamp_ms DESC) <= 200
)
GROUP BY ALL
