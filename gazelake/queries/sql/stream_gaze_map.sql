-- Each site's screen map once all samples have arrived.
-- builds on: clean_samples
WITH placed AS (
    SELECT
        site,
        30 * comb_gaze_x / 1920 AS sx,
        30 * comb_gaze_y / (1080 * sqrt(3)) AS sy,
        (sx - floor(sx + 0.5)) ** 2 + 3 * (sy - floor(sy + 0.5)) ** 2
            <= (sx - (floor(sx) + 0.5)) ** 2 + 3 * (sy - (floor(sy) + 0.5)) ** 2 AS is_even,
        if(is_even, floor(sx + 0.5), floor(sx)) AS hex_column,
        if(is_even, 2 * floor(sy + 0.5), 2 * floor(sy) + 1) AS hex_row
    FROM clean_samples
    LEFT JOIN recordings USING (session_id)
    WHERE comb_gaze_x BETWEEN 0 AND 1920 AND comb_gaze_y BETWEEN 0 AND 1080
)
SELECT
    site,
    (31 * hex_row + hex_column + 1)::INT AS cell_id,
    (hex_column + hex_row % 2 / 2) * 1920 / 30 AS hex_x,
    hex_row / 2 * 1080 * sqrt(3) / 30 AS hex_y,
    count(*) AS count
FROM placed
GROUP BY ALL
