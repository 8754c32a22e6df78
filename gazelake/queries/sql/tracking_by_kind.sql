-- Tracking per session and kind of block, and the designed trials in which the block is lost or absent.
-- builds on: tracking_by_block
WITH kinds AS (
    SELECT session_id, block, count(*) AS n, count(comb_gaze_x + comb_gaze_y) AS tracked
    FROM combine_recording
    WHERE block <> 'response'
    GROUP BY ALL
),
trials AS (
    SELECT session_id, block, count(*) FILTER (perc = 0) AS lost, count(*) FILTER (n IS NULL) AS without_rows
    FROM tracking_by_block
    GROUP BY ALL
)
SELECT
    kinds.*,
    round_even(10000 * tracked / n, 0) / 100 AS perc,
    coalesce(lost, 0) AS lost_trials,
    coalesce(without_rows, 0) AS absent_trials
FROM kinds LEFT JOIN trials USING (session_id, block)
