-- The percentage of each eye's tracked rows within the screen and within the stimulus area.
-- builds on: combine_recording
SELECT
    session_id,
    'screen' AS region,
    round_even(
        10000 * count(*) FILTER (block <> 'response' AND comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080)
        / nullif(count(comb_gaze_x + comb_gaze_y) FILTER (block <> 'response'), 0), 0
    ) / 100 AS comb_avg_within,
    round_even(
        10000 * count(*) FILTER (block <> 'response' AND left_gaze_x BETWEEN 0 AND 1920 AND left_gaze_y BETWEEN 0 AND 1080)
        / nullif(count(left_gaze_x + left_gaze_y) FILTER (block <> 'response'), 0), 0
    ) / 100 AS left_avg_within,
    round_even(
        10000 * count(*) FILTER (block <> 'response' AND right_gaze_x BETWEEN 0 AND 1920 AND right_gaze_y BETWEEN 0 AND 1080)
        / nullif(count(right_gaze_x + right_gaze_y) FILTER (block <> 'response'), 0), 0
    ) / 100 AS right_avg_within
FROM combine_recording
GROUP BY session_id
UNION ALL
SELECT
    session_id,
    'stimulus' AS region,
    round_even(
        10000 * count(*) FILTER (block = 'stimulus' AND comb_gaze_x BETWEEN 540 AND 1380 AND comb_gaze_y BETWEEN 0 AND 540)
        / nullif(count(comb_gaze_x + comb_gaze_y) FILTER (block = 'stimulus'), 0), 0
    ) / 100 AS comb_avg_within,
    round_even(
        10000 * count(*) FILTER (block = 'stimulus' AND left_gaze_x BETWEEN 540 AND 1380 AND left_gaze_y BETWEEN 0 AND 540)
        / nullif(count(left_gaze_x + left_gaze_y) FILTER (block = 'stimulus'), 0), 0
    ) / 100 AS left_avg_within,
    round_even(
        10000 * count(*) FILTER (block = 'stimulus' AND right_gaze_x BETWEEN 540 AND 1380 AND right_gaze_y BETWEEN 0 AND 540)
        / nullif(count(right_gaze_x + right_gaze_y) FILTER (block = 'stimulus'), 0), 0
    ) / 100 AS right_avg_within
FROM combine_recording
GROUP BY session_id
