-- Legacy dilations under both baseline rules.
-- builds on: legacy_preprocess
SELECT
    session_id,
    trial,
    epoch,
    fix_median_average_pupil_size AS legacy_baseline,
    current_baseline,
    stim_med_average_pupil_norm_fix AS legacy_norm,
    stim_med_average_pupil_size / nullif(current_baseline, 0) AS current_norm
FROM legacy_preprocess
LEFT JOIN legacy_fixation_baseline USING (session_id, trial)
LEFT JOIN (
    SELECT session_id, trial, median(average_pupil_size) AS current_baseline
    FROM (
        SELECT * FROM legacy_prepare_samples
        WHERE block = 'fixationtime' AND average_gaze_x BETWEEN 0 AND 1920 AND average_gaze_y BETWEEN 0 AND 1080
        QUALIFY row_number() OVER (PARTITION BY session_id, trial ORDER BY timestamp_ms DESC) <= 200
    )
    GROUP BY ALL
) USING (session_id, trial)
