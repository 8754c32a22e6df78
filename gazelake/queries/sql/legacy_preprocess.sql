-- Legacy epoch statistics, and their medians relative to both baselines.
-- builds on: legacy_stimulus_epochs, legacy_fixation_baseline, legacy_prefixation_baseline
SELECT
    epochs.*,
    stim_med_average_pupil_size / nullif(fix_median_average_pupil_size, 0) AS stim_med_average_pupil_norm_fix,
    stim_med_average_pupil_size / nullif(pf_median_average_pupil_size, 0) AS stim_med_average_pupil_norm_pf,
    stim_med_left_pupil_size / nullif(fix_median_left_pupil_size, 0) AS stim_med_left_pupil_norm_fix,
    stim_med_left_pupil_size / nullif(pf_median_left_pupil_size, 0) AS stim_med_left_pupil_norm_pf,
    stim_med_right_pupil_size / nullif(fix_median_right_pupil_size, 0) AS stim_med_right_pupil_norm_fix,
    stim_med_right_pupil_size / nullif(pf_median_right_pupil_size, 0) AS stim_med_right_pupil_norm_pf
FROM (
    SELECT
        session_id,
        trial,
        epoch,
        min(stimuli) AS stimuli,
        min(group_label) AS group_label,
        min(key_resp_rt) AS key_resp_rt,
        min(key_resp_corr) AS key_resp_corr,
        min(correct_ans) AS correct_ans,
        avg(average_gaze_x) AS stim_mean_average_gaze_x,
        median(average_gaze_x) AS stim_med_average_gaze_x,
        stddev_samp(average_gaze_x) AS stim_sd_average_gaze_x,
        avg(left_gaze_x) AS stim_mean_left_gaze_x,
        median(left_gaze_x) AS stim_med_left_gaze_x,
        stddev_samp(left_gaze_x) AS stim_sd_left_gaze_x,
        avg(right_gaze_x) AS stim_mean_right_gaze_x,
        median(right_gaze_x) AS stim_med_right_gaze_x,
        stddev_samp(right_gaze_x) AS stim_sd_right_gaze_x,
        avg(average_gaze_y) AS stim_mean_average_gaze_y,
        median(average_gaze_y) AS stim_med_average_gaze_y,
        stddev_samp(average_gaze_y) AS stim_sd_average_gaze_y,
        avg(left_gaze_y) AS stim_mean_left_gaze_y,
        median(left_gaze_y) AS stim_med_left_gaze_y,
        stddev_samp(left_gaze_y) AS stim_sd_left_gaze_y,
        avg(right_gaze_y) AS stim_mean_right_gaze_y,
        median(right_gaze_y) AS stim_med_right_gaze_y,
        stddev_samp(right_gaze_y) AS stim_sd_right_gaze_y,
        avg(average_pupil_size) AS stim_mean_average_pupil_size,
        median(average_pupil_size) AS stim_med_average_pupil_size,
        stddev_samp(average_pupil_size) AS stim_sd_average_pupil_size,
        avg(left_pupil_size) AS stim_mean_left_pupil_size,
        median(left_pupil_size) AS stim_med_left_pupil_size,
        stddev_samp(left_pupil_size) AS stim_sd_left_pupil_size,
        avg(right_pupil_size) AS stim_mean_right_pupil_size,
        median(right_pupil_size) AS stim_med_right_pupil_size,
        stddev_samp(right_pupil_size) AS stim_sd_right_pupil_size,
        count(*) AS stim_n
    FROM legacy_stimulus_epochs
    WHERE average_gaze_x BETWEEN 540 AND 1380 AND average_gaze_y BETWEEN 270 AND 810
    GROUP BY session_id, trial, epoch
) epochs
LEFT JOIN legacy_fixation_baseline USING (session_id, trial)
LEFT JOIN legacy_prefixation_baseline USING (session_id, trial)
