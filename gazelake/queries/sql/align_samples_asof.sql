-- Each sample under the latest marker at or before it.
-- builds on: clean_samples, trial_markers
SELECT
    s.session_id, s.timestamp_ms, row_no, trial, block, s.timestamp_ms - marker_ms AS ms_in_block,
    stimuli, trial_type, correct_ans, key_resp_corr, key_resp_rt,
    comb_gaze_x, comb_gaze_y, comb_pupil_size, left_pupil_size, right_pupil_size
FROM clean_samples s
ASOF JOIN (
    SELECT * FROM trial_markers
    WHERE marker_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, marker_ms ORDER BY row_no DESC, block_pos DESC) = 1
) m ON s.session_id = m.session_id AND s.timestamp_ms >= m.marker_ms
WHERE block IN ('fixation', 'stimulus', 'response')
