-- The sliding windows once all samples have arrived.
-- builds on: clean_samples
SELECT
    session_id,
    window_start_ms,
    count(*) AS n,
    count(comb_gaze_x + comb_gaze_y) AS tracked,
    count(*) FILTER (comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080) AS on_screen,
    count(*) FILTER (comb_in_blink) AS blinking,
    avg(comb_pupil_size) AS mean_pupil
FROM (SELECT *, 1000 * (floor(timestamp_ms / 1000)::BIGINT - unnest([0, 1])) AS window_start_ms FROM clean_samples)
GROUP BY ALL
