-- The on-screen pupil sizes of the stimulus blocks per measure and eye, and whether a box takes each.
-- builds on: eye_samples
SELECT
    session_id,
    eye_label AS eye,
    unnest(['raw', 'mean_norm', 'med_norm']) AS measure,
    unnest([pupil_size, mean_norm, med_norm]) AS size,
    unnest([
        0,
        mean_comb_pupil_norm_fix + mean_left_pupil_norm_fix + mean_right_pupil_norm_fix,
        med_comb_pupil_norm_fix + med_left_pupil_norm_fix + med_right_pupil_norm_fix
    ]) IS NOT NULL AS is_taken
FROM eye_samples
WHERE block = 'stimulus' AND comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080
