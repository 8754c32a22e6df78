-- Every combined row with its pupil sizes divided by the trial's baseline.
-- builds on: combine_recording, fixation_baseline
SELECT
    session_id, timestamp_ms, row_no, block, trial, recording_session_label,
    stimuli, trial_type, correct_ans, key_resp_corr, key_resp_rt, comb_acceleration_x,
    comb_gaze_x, comb_gaze_y, comb_in_blink, comb_in_saccade, comb_pupil_size,
    comb_pupil_size / nullif(fix_median_comb_pupil_size, 0) AS med_comb_pupil_norm_fix,
    comb_pupil_size / nullif(fix_mean_comb_pupil_size, 0) AS mean_comb_pupil_norm_fix,
    left_gaze_x, left_gaze_y, left_in_blink, left_in_saccade, left_pupil_size,
    left_pupil_size / nullif(fix_median_left_pupil_size, 0) AS med_left_pupil_norm_fix,
    left_pupil_size / nullif(fix_mean_left_pupil_size, 0) AS mean_left_pupil_norm_fix,
    right_gaze_x, right_gaze_y, right_in_blink, right_in_saccade, right_pupil_size,
    right_pupil_size / nullif(fix_median_right_pupil_size, 0) AS med_right_pupil_norm_fix,
    right_pupil_size / nullif(fix_mean_right_pupil_size, 0) AS mean_right_pupil_norm_fix,
    missing_samples
FROM combine_recording
LEFT JOIN fixation_baseline USING (session_id, trial)
