-- The legacy epochs that have a fixation baseline, as they are before saving.
-- builds on: legacy_preprocess
SELECT session_id, trial, epoch, stim_med_average_pupil_norm_fix, stim_med_average_pupil_norm_pf, stim_n
FROM legacy_preprocess
WHERE stim_med_average_pupil_norm_fix IS NOT NULL
