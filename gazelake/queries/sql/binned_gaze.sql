-- Each eye's gaze with its hexagon on the screen map, the stimulus map and the fine stimulus map.
-- builds on: eye_samples
WITH scaled AS (
    SELECT *, b * (x - x0) / (x1 - x0) AS sx, b * (y - y0) / ((y1 - y0) * sqrt(3)) AS sy
    FROM eye_samples
    JOIN (
        VALUES
            ('screen', 'fixation', 0, 1920, 0, 1080, 30),
            ('screen', 'stimulus', 0, 1920, 0, 1080, 30),
            ('stimulus', 'stimulus', 540, 1380, 0, 540, 30),
            ('fine', 'stimulus', 540, 1380, 0, 540, 40)
    ) grids (grid, block, x0, x1, y0, y1, b) USING (block)
    WHERE x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1
),
placed AS (
    SELECT
        *,
        (sx - floor(sx + 0.5)) ** 2 + 3 * (sy - floor(sy + 0.5)) ** 2
            <= (sx - (floor(sx) + 0.5)) ** 2 + 3 * (sy - (floor(sy) + 0.5)) ** 2 AS is_even,
        if(is_even, floor(sx + 0.5), floor(sx)) AS hex_column,
        if(is_even, 2 * floor(sy + 0.5), 2 * floor(sy) + 1) AS hex_row
    FROM scaled
)
SELECT
    *,
    (hex_row * (b + 1) + hex_column + 1)::INT AS cell_id,
    x0 + (hex_column + hex_row % 2 / 2) * (x1 - x0) / b AS hex_x,
    y0 + hex_row / 2 * (y1 - y0) * sqrt(3) / b AS hex_y
FROM placed
