-- Gaze and pupil statistics per epoch, over the rows with gaze on the picture.
-- builds on: stimulus_epochs
SELECT
    session_id,
    trial,
    epoch,
    min(stimuli) AS stimuli,
    min(trial_type) AS trial_type,
    min(correct_ans) AS correct_ans,
    min(key_resp_corr) AS key_resp_corr,
    min(key_resp_rt) AS key_resp_rt,
    avg(comb_gaze_x) AS stim_mean_comb_gaze_x,
    median(comb_gaze_x) AS stim_med_comb_gaze_x,
    stddev_samp(comb_gaze_x) AS stim_sd_comb_gaze_x,
    avg(left_gaze_x) AS stim_mean_left_gaze_x,
    median(left_gaze_x) AS stim_med_left_gaze_x,
    stddev_samp(left_gaze_x) AS stim_sd_left_gaze_x,
    avg(right_gaze_x) AS stim_mean_right_gaze_x,
    median(right_gaze_x) AS stim_med_right_gaze_x,
    stddev_samp(right_gaze_x) AS stim_sd_right_gaze_x,
    avg(comb_gaze_y) AS stim_mean_comb_gaze_y,
    median(comb_gaze_y) AS stim_med_comb_gaze_y,
    stddev_samp(comb_gaze_y) AS stim_sd_comb_gaze_y,
    avg(left_gaze_y) AS stim_mean_left_gaze_y,
    median(left_gaze_y) AS stim_med_left_gaze_y,
    stddev_samp(left_gaze_y) AS stim_sd_left_gaze_y,
    avg(right_gaze_y) AS stim_mean_right_gaze_y,
    median(right_gaze_y) AS stim_med_right_gaze_y,
    stddev_samp(right_gaze_y) AS stim_sd_right_gaze_y,
    avg(comb_pupil_size) AS stim_mean_comb_pupil_size,
    median(comb_pupil_size) AS stim_med_comb_pupil_size,
    stddev_samp(comb_pupil_size) AS stim_sd_comb_pupil_size,
    avg(left_pupil_size) AS stim_mean_left_pupil_size,
    median(left_pupil_size) AS stim_med_left_pupil_size,
    stddev_samp(left_pupil_size) AS stim_sd_left_pupil_size,
    avg(right_pupil_size) AS stim_mean_right_pupil_size,
    median(right_pupil_size) AS stim_med_right_pupil_size,
    stddev_samp(right_pupil_size) AS stim_sd_right_pupil_size,
    median(med_comb_pupil_norm_fix) AS stim_med_comb_pupil_norm_fix,
    median(med_left_pupil_norm_fix) AS stim_med_left_pupil_norm_fix,
    median(med_right_pupil_norm_fix) AS stim_med_right_pupil_norm_fix,
    stddev_samp(med_comb_pupil_norm_fix) AS stim_sd_med_comb_pupil_norm_fix,
    stddev_samp(med_left_pupil_norm_fix) AS stim_sd_med_left_pupil_norm_fix,
    stddev_samp(med_right_pupil_norm_fix) AS stim_sd_med_right_pupil_norm_fix,
    median(mean_comb_pupil_norm_fix) AS stim_mean_comb_pupil_norm_fix,
    median(mean_left_pupil_norm_fix) AS stim_mean_left_pupil_norm_fix,
    median(mean_right_pupil_norm_fix) AS stim_mean_right_pupil_norm_fix,
    stddev_samp(mean_comb_pupil_norm_fix) AS stim_sd_mean_comb_pupil_norm_fix,
    stddev_samp(mean_left_pupil_norm_fix) AS stim_sd_mean_left_pupil_norm_fix,
    stddev_samp(mean_right_pupil_norm_fix) AS stim_sd_mean_right_pupil_norm_fix,
    count(*) AS stim_n
FROM stimulus_epochs
WHERE stim_w = 200 AND comb_gaze_x BETWEEN 540 AND 1380 AND comb_gaze_y BETWEEN 0 AND 540
GROUP BY session_id, trial, epoch
