-- The mean and the peak of each trial's dilations.
-- builds on: preprocess_study
SELECT
    session_id,
    trial,
    min(stimuli) AS stimuli,
    min(trial_type) AS trial_type,
    min(key_resp_corr) AS key_resp_corr,
    count(*) AS epochs,
    avg(stim_med_comb_pupil_norm_fix) AS mean_dilation,
    peak_dilation,
    min(epoch) FILTER (peak_dilation - stim_med_comb_pupil_norm_fix <= 1e-9) AS peak_epoch
FROM (
    SELECT *, max(stim_med_comb_pupil_norm_fix) OVER (PARTITION BY session_id, trial) AS peak_dilation
    FROM preprocess_study
    WHERE stim_med_comb_pupil_norm_fix IS NOT NULL
)
GROUP BY session_id, trial, peak_dilation
