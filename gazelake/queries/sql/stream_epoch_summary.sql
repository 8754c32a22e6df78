-- The epochs once all samples have arrived.
-- builds on: preprocess_study
SELECT
    session_id, trial, epoch, stim_n,
    stim_med_comb_pupil_size, stim_med_left_pupil_size, stim_med_right_pupil_size,
    stim_med_comb_pupil_norm_fix, stim_med_left_pupil_norm_fix, stim_med_right_pupil_norm_fix
FROM preprocess_study
