-- Which eyes were tracked, and how well they agree.
-- builds on: clean_samples
SELECT
    session_id,
    count(*) FILTER (has_left AND has_right) AS both_eyes,
    count(*) FILTER (has_left AND NOT has_right) AS left_only,
    count(*) FILTER (NOT has_left AND has_right) AS right_only,
    count(*) FILTER (NOT has_left AND NOT has_right) AS neither,
    median(sqrt((left_gaze_x - right_gaze_x) ** 2 + (left_gaze_y - right_gaze_y) ** 2)) AS median_disparity,
    if(count(left_pupil_size + right_pupil_size) >= 3, nullif(corr(left_pupil_size, right_pupil_size), 'NaN'), NULL)
        AS pupil_r
FROM (
    SELECT *, left_gaze_x + left_gaze_y IS NOT NULL AS has_left, right_gaze_x + right_gaze_y IS NOT NULL AS has_right
    FROM clean_samples
)
GROUP BY session_id
