-- Each gaze sample once, with lost values null and flags boolean.
SELECT DISTINCT
    session_id,
    timestamp_ms,
    recording_session_label,
    if(isfinite(average_acceleration_x), average_acceleration_x, NULL) AS comb_acceleration_x,
    if(isfinite(average_gaze_x), average_gaze_x, NULL) AS comb_gaze_x,
    if(isfinite(average_gaze_y), average_gaze_y, NULL) AS comb_gaze_y,
    average_in_blink <> 0 AS comb_in_blink,
    average_in_saccade <> 0 AS comb_in_saccade,
    if(isfinite(average_pupil_size), average_pupil_size, NULL) AS comb_pupil_size,
    if(isfinite(left_gaze_x), left_gaze_x, NULL) AS left_gaze_x,
    if(isfinite(left_gaze_y), left_gaze_y, NULL) AS left_gaze_y,
    left_in_blink <> 0 AS left_in_blink,
    left_in_saccade <> 0 AS left_in_saccade,
    if(isfinite(left_pupil_size), left_pupil_size, NULL) AS left_pupil_size,
    if(isfinite(right_gaze_x), right_gaze_x, NULL) AS right_gaze_x,
    if(isfinite(right_gaze_y), right_gaze_y, NULL) AS right_gaze_y,
    right_in_blink <> 0 AS right_in_blink,
    right_in_saccade <> 0 AS right_in_saccade,
    if(isfinite(right_pupil_size), right_pupil_size, NULL) AS right_pupil_size
FROM gaze_samples
