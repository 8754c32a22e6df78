-- One row per log row and problem.
-- builds on: trial_markers
SELECT session_id, row_no, 'repeated_trial' AS problem, trial FROM trial_markers
QUALIFY row_no > min(row_no) OVER (PARTITION BY session_id, trial)
UNION
SELECT session_id, row_no, 'skipped_trial', trial FROM trial_markers a
WHERE trial > 0 AND NOT EXISTS (FROM trial_markers b WHERE b.session_id = a.session_id AND b.trial = a.trial - 1)
UNION
SELECT session_id, row_no, 'missing_marker', trial FROM trial_markers WHERE marker_ms IS NULL
UNION
SELECT session_id, row_no, 'backward_marker', trial FROM trial_markers
QUALIFY marker_ms < max(marker_ms) OVER (PARTITION BY session_id, row_no ORDER BY block_pos)
UNION
SELECT session_id, row_no, 'unknown_picture', trial FROM trial_markers ANTI JOIN pictures USING (stimuli)
