-- Moves of gaze from one area to another.
-- builds on: combine_recording
SELECT
    from_area_id,
    to_area_id,
    stimuli,
    count(*) AS transitions,
    count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_area_id) AS probability
FROM (
    SELECT
        session_id,
        stimuli,
        min(area_id) AS to_area_id,
        lag(min(area_id)) OVER (PARTITION BY session_id, trial, stimuli ORDER BY timestamp_ms) AS from_area_id
    FROM combine_recording
    JOIN interest_areas USING (stimuli)
    WHERE block = 'stimulus' AND comb_gaze_x BETWEEN x_min AND x_max AND comb_gaze_y BETWEEN y_min AND y_max
    GROUP BY session_id, trial, stimuli, timestamp_ms, row_no
)
WHERE from_area_id <> to_area_id
GROUP BY from_area_id, to_area_id, stimuli
