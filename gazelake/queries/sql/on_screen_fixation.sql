-- The on-screen fixation rows, with their place from the trial's end among these and among all its fixation
-- rows.
-- builds on: combine_recording
SELECT *, row_number() OVER (PARTITION BY session_id, trial ORDER BY place_among_all) AS place
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, trial ORDER BY timestamp_ms DESC) AS place_among_all
    FROM combine_recording
    WHERE block = 'fixation'
)
WHERE comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080
