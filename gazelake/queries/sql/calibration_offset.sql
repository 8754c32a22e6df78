-- Where gaze rested in the baseline window, and the stimulus rows on the picture before and after moving that
-- spot onto the cross.
-- builds on: on_screen_fixation
SELECT
    session_id,
    trial,
    median_x,
    median_y,
    count(*) FILTER (comb_gaze_x BETWEEN 540 AND 1380 AND comb_gaze_y BETWEEN 0 AND 540) AS inside_before,
    count(*) FILTER (
        comb_gaze_x - (median_x - 960) BETWEEN 540 - 1e-6 AND 1380 + 1e-6
        AND comb_gaze_y - (median_y - 540) BETWEEN -1e-6 AND 540 + 1e-6
    ) AS inside_after
FROM (
    SELECT session_id, trial, median(comb_gaze_x) AS median_x, median(comb_gaze_y) AS median_y
    FROM on_screen_fixation
    WHERE place <= 200
    GROUP BY ALL
)
LEFT JOIN (FROM combine_recording WHERE block = 'stimulus') USING (session_id, trial)
GROUP BY ALL
