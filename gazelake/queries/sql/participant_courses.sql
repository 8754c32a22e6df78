-- Each participant's mean dilation per trial type and epoch.
-- builds on: preprocess_study
SELECT participant_id, trial_type, epoch, avg(stim_med_comb_pupil_norm_fix) AS dilation, count(*) AS trials
FROM preprocess_study
JOIN recordings USING (session_id)
WHERE stim_med_comb_pupil_norm_fix IS NOT NULL AND participant_id IS NOT NULL
GROUP BY ALL
