-- Each sample once, and linear steps towards the next one if that is at most 10 ms away.
WITH measured AS (
    SELECT DISTINCT
        session_id, timestamp_ms, recording_session_label, COLUMNS('_in_(blink|saccade)$'),
        if(isfinite(COLUMNS('_(x|y|size)$')), COLUMNS('_(x|y|size)$'), NULL)
    FROM gaze_samples
),
paired AS (
    SELECT *, lead(measured) OVER recording AS next, lead(timestamp_ms) OVER recording - timestamp_ms AS gap
    FROM measured
    WINDOW recording AS (PARTITION BY session_id ORDER BY timestamp_ms)
)
SELECT
    session_id,
    timestamp_ms + step AS timestamp_ms,
    step = 0 AS measured,
    recording_session_label,
    average_acceleration_x + if(step = 0, 0, (next.average_acceleration_x - average_acceleration_x) * step / gap)
        AS average_acceleration_x,
    average_gaze_x + if(step = 0, 0, (next.average_gaze_x - average_gaze_x) * step / gap) AS average_gaze_x,
    average_gaze_y + if(step = 0, 0, (next.average_gaze_y - average_gaze_y) * step / gap) AS average_gaze_y,
    average_in_blink,
    average_in_saccade,
    average_pupil_size + if(step = 0, 0, (next.average_pupil_size - average_pupil_size) * step / gap)
        AS average_pupil_size,
    left_gaze_x + if(step = 0, 0, (next.left_gaze_x - left_gaze_x) * step / gap) AS left_gaze_x,
    left_gaze_y + if(step = 0, 0, (next.left_gaze_y - left_gaze_y) * step / gap) AS left_gaze_y,
    left_in_blink,
    left_in_saccade,
    left_pupil_size + if(step = 0, 0, (next.left_pupil_size - left_pupil_size) * step / gap) AS left_pupil_size,
    right_gaze_x + if(step = 0, 0, (next.right_gaze_x - right_gaze_x) * step / gap) AS right_gaze_x,
    right_gaze_y + if(step = 0, 0, (next.right_gaze_y - right_gaze_y) * step / gap) AS right_gaze_y,
    right_in_blink,
    right_in_saccade,
    right_pupil_size + if(step = 0, 0, (next.right_pupil_size - right_pupil_size) * step / gap) AS right_pupil_size
FROM (SELECT *, unnest(range(if(gap <= 10, gap, 1))) AS step FROM paired)
