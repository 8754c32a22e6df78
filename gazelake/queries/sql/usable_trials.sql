-- The verdict on every logged trial.
-- builds on: trial_markers, fixation_baseline, epoch_tail_stats, preprocess_study
SELECT
    session_id,
    trial,
    coalesce(n, 0) AS stimulus_rows,
    coalesce(kept, 0)::BIGINT AS kept_rows,
    CASE
        WHEN stimulus_rows = 0 THEN 'no_stimulus'
        WHEN coalesce(fix_median_comb_pupil_size, 0) = 0 THEN 'no_baseline'
        WHEN kept_rows < stimulus_rows / 2 THEN 'little_gaze'
        ELSE 'usable'
    END AS status
FROM (SELECT DISTINCT session_id, trial FROM trial_markers)
LEFT JOIN epoch_tail_stats USING (session_id, trial)
LEFT JOIN fixation_baseline USING (session_id, trial)
LEFT JOIN (SELECT session_id, trial, sum(stim_n) AS kept FROM preprocess_study GROUP BY ALL) USING (session_id, trial)
