-- Markers joined to the samples of exactly their time, and then filled down column by column.
-- builds on: clean_samples, trial_markers
SELECT * FROM (
    SELECT
        s.session_id,
        s.timestamp_ms,
        last_value(m.row_no IGNORE NULLS) OVER so_far AS row_no,
        last_value(m.block IGNORE NULLS) OVER so_far AS block,
        last_value(m.trial IGNORE NULLS) OVER so_far AS trial,
        s.recording_session_label,
        last_value(m.stimuli IGNORE NULLS) OVER so_far AS stimuli,
        last_value(m.trial_type IGNORE NULLS) OVER so_far AS trial_type,
        last_value(m.correct_ans IGNORE NULLS) OVER so_far AS correct_ans,
        last_value(m.key_resp_corr IGNORE NULLS) OVER so_far AS key_resp_corr,
        last_value(m.key_resp_rt IGNORE NULLS) OVER so_far AS key_resp_rt,
        s.* EXCLUDE (session_id, timestamp_ms, recording_session_label)
    FROM clean_samples s
    LEFT JOIN trial_markers m ON m.session_id = s.session_id AND m.marker_ms = s.timestamp_ms
    WINDOW so_far AS (PARTITION BY s.session_id ORDER BY s.timestamp_ms, m.row_no, m.block_pos ROWS UNBOUNDED PRECEDING)
)
WHERE block IN ('fixation', 'stimulus', 'response')
