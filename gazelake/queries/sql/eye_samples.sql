-- The normalised rows, once per eye.
-- builds on: normalize_samples
SELECT
    *,
    unnest(['comb', 'left', 'right']) AS eye,
    unnest(['Combined', 'Left', 'Right']) AS eye_label,
    unnest([comb_gaze_x, left_gaze_x, right_gaze_x]) AS x,
    unnest([comb_gaze_y, left_gaze_y, right_gaze_y]) AS y,
    unnest([comb_pupil_size, left_pupil_size, right_pupil_size]) AS pupil_size,
    unnest([med_comb_pupil_norm_fix, med_left_pupil_norm_fix, med_right_pupil_norm_fix]) AS med_norm,
    unnest([mean_comb_pupil_norm_fix, mean_left_pupil_norm_fix, mean_right_pupil_norm_fix]) AS mean_norm
FROM normalize_samples
