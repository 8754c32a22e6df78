-- Whether a sample has the time of each marker, and the wait for the next sample.
-- builds on: trial_markers
SELECT
    session_id, row_no, block, trial, marker_ms,
    CASE
        WHEN marker_ms IS NULL THEN 'unlogged'
        WHEN next_ms IS DISTINCT FROM marker_ms THEN 'lost'
        WHEN count(*) OVER (PARTITION BY session_id, marker_ms) > 1 THEN 'tied'
        ELSE 'matched'
    END AS status,
    next_ms - marker_ms AS wait_ms
FROM (
    SELECT
        *,
        (SELECT min(timestamp_ms) FROM gaze_samples s WHERE s.session_id = m.session_id AND timestamp_ms >= marker_ms)
            AS next_ms
    FROM trial_markers m
)
