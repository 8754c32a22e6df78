-- Each picture's map over all sessions.
-- builds on: binned_gaze
SELECT
    stimuli, cell_id, hex_x, hex_y,
    count(*) AS count,
    count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY stimuli) AS hex_ncount
FROM binned_gaze
WHERE grid = 'stimulus' AND eye = 'comb' AND stimuli IS NOT NULL
GROUP BY stimuli, cell_id, hex_x, hex_y
QUALIFY hex_ncount >= 0.001
