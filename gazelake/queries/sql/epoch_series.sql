-- Six median pupil sizes per epoch.
-- builds on: preprocess_study
SELECT
    session_id,
    trial,
    epoch,
    unnest(['comb', 'comb', 'left', 'left', 'right', 'right']) AS eye,
    unnest(['raw', 'normalized', 'raw', 'normalized', 'raw', 'normalized']) AS measure,
    unnest([
        stim_med_comb_pupil_size, stim_med_comb_pupil_norm_fix,
        stim_med_left_pupil_size, stim_med_left_pupil_norm_fix,
        stim_med_right_pupil_size, stim_med_right_pupil_norm_fix
    ]) AS value
FROM preprocess_study
