-- What each table holds for every session.
SELECT
    session_id,
    session_id IN (SELECT session_id FROM recordings) AS registered,
    (SELECT participant_id FROM recordings t WHERE t.session_id = s.session_id) AS participant_id,
    (SELECT count(DISTINCT timestamp_ms) FROM gaze_samples t WHERE t.session_id = s.session_id) AS samples,
    (SELECT count(*) - count(DISTINCT timestamp_ms) FROM gaze_samples t WHERE t.session_id = s.session_id)
        AS repeated_samples,
    (SELECT count(DISTINCT row_no) FROM trial_log t WHERE t.session_id = s.session_id) AS log_rows,
    (SELECT count(DISTINCT remember_loop_this_trial_n) FROM trial_log t WHERE t.session_id = s.session_id)
        AS logged_trials,
    (SELECT max(remember_loop_this_trial_n)::BIGINT + 1 FROM trial_log t WHERE t.session_id = s.session_id)
        AS trial_count,
    (SELECT count(*) FROM deliveries t WHERE t.session_id = s.session_id) AS delivery_count
FROM (
    SELECT session_id FROM gaze_samples
    UNION SELECT session_id FROM trial_log
    UNION SELECT session_id FROM recordings
    UNION SELECT session_id FROM deliveries
) s
