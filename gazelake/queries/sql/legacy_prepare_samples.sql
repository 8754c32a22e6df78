-- Each legacy sample once, typed and with default labels.
WITH numeric_text AS (
    SELECT DISTINCT
        session_id,
        timestamp_ms,
        coalesce(trials_this_n, 0) AS trial,
        coalesce(block, 'instructions') AS block,
        stimuli, group_label, key_resp_rt, key_resp_corr, correct_ans,
        regexp_extract(
            COLUMNS('^(average|left|right)_'), '^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$', 1
        )
    FROM legacy_samples
),
numbers AS (
    SELECT
        session_id, timestamp_ms, trial, block, stimuli, group_label, key_resp_corr, correct_ans,
        if(isfinite(key_resp_rt), key_resp_rt, NULL) AS key_resp_rt,
        nullif(nullif(try_cast(COLUMNS('^(average|left|right)_') AS DOUBLE), 'Infinity'), '-Infinity')
    FROM numeric_text
)
SELECT
    session_id, timestamp_ms, trial, block, stimuli, group_label, key_resp_rt, key_resp_corr, correct_ans,
    average_acceleration_x,
    average_gaze_x,
    average_gaze_y,
    average_in_blink <> 0 AS average_in_blink,
    average_in_saccade <> 0 AS average_in_saccade,
    average_pupil_size,
    left_gaze_x,
    left_gaze_y,
    left_in_blink <> 0 AS left_in_blink,
    left_in_saccade <> 0 AS left_in_saccade,
    left_pupil_size,
    right_gaze_x,
    right_gaze_y,
    right_in_blink <> 0 AS right_in_blink,
    right_in_saccade <> 0 AS right_in_saccade,
    right_pupil_size,
    sqrt((average_gaze_x - 960) ** 2 + (average_gaze_y - 540) ** 2) AS average_gaze_dist
FROM numbers
