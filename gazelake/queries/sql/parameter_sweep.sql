-- The combined eye's epochs under two baseline windows and three epoch widths.
-- builds on: on_screen_fixation, stimulus_epochs
WITH baselines AS (
    SELECT fix_l, session_id, trial, median(comb_pupil_size) AS baseline, max(place_among_all) - fix_l AS skipped
    FROM (SELECT *, unnest([100, 200]) AS fix_l FROM on_screen_fixation)
    WHERE place <= fix_l
    GROUP BY fix_l, session_id, trial
)
SELECT
    fix_l, stim_w, session_id, trial, epoch,
    count(*) AS stim_n,
    median(comb_pupil_size) AS stim_med_comb_pupil_size,
    median(comb_pupil_size / nullif(baseline, 0)) AS stim_med_comb_pupil_norm_fix,
    min(skipped) AS missing_samples
FROM (SELECT *, unnest([100, 200]) AS fix_l FROM stimulus_epochs)
LEFT JOIN baselines USING (fix_l, session_id, trial)
WHERE comb_gaze_x BETWEEN 540 AND 1380 AND comb_gaze_y BETWEEN 0 AND 540
GROUP BY ALL
