-- Gaze within each area of each showing of a picture.
-- builds on: normalize_samples
SELECT
    session_id, trial, area_id, stimuli, area_name,
    count(*) FILTER (is_inside) AS samples,
    count(*) FILTER (is_inside) / nullif(count(comb_gaze_x + comb_gaze_y), 0) AS share,
    min(timestamp_ms) FILTER (is_inside) - min(timestamp_ms) AS first_look_ms,
    median(med_comb_pupil_norm_fix) FILTER (is_inside) AS pupil_med
FROM (
    SELECT *, comb_gaze_x BETWEEN x_min AND x_max AND comb_gaze_y BETWEEN y_min AND y_max AS is_inside
    FROM normalize_samples
    JOIN interest_areas USING (stimuli)
    WHERE block = 'stimulus'
)
GROUP BY ALL
