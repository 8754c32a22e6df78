-- Tracking in every designed block of each delivery, whichever blocks its log names, beside its overall figures.
-- builds on: labelled_cells
WITH gaze AS (
    SELECT
        delivery_id, timestamp_ms, row_no, marker_pos, trial, block,
        max(number) FILTER (name = 'average_gaze_x') AS x, max(number) FILTER (name = 'average_gaze_y') AS y
    FROM labelled_cells
    GROUP BY ALL
),
judged AS (SELECT *, 30 * x / 1920 AS sx, 30 * y / (1080 * sqrt(3)) AS sy FROM gaze WHERE block <> 'response'),
dense AS (
    SELECT delivery_id, count(*) AS samples
    FROM judged
    WHERE x BETWEEN 0 AND 1920 AND y BETWEEN 0 AND 1080
    GROUP BY delivery_id, if(
        (sx - floor(sx + 0.5)) ** 2 + 3 * (sy - floor(sy + 0.5)) ** 2
            <= (sx - (floor(sx) + 0.5)) ** 2 + 3 * (sy - (floor(sy) + 0.5)) ** 2,
        [floor(sx + 0.5), floor(sy + 0.5)],
        [floor(sx) + 0.5, floor(sy) + 0.5]
    )
    QUALIFY samples / sum(samples) OVER (PARTITION BY delivery_id) >= 0.001
),
counted AS (
    SELECT
        delivery_id, trial, block,
        count(*) AS n, count(x + y) AS tracked, round_even(10000 * count(x + y) / count(*), 0) / 100 AS perc
    FROM judged
    GROUP BY GROUPING SETS ((delivery_id, trial, block), (delivery_id))
)
SELECT
    delivery_id, trial::INT AS trial, block, n, tracked, perc, overall_perc,
    count(*) OVER (PARTITION BY delivery_id) AS designed_blocks,
    count(*) FILTER (perc = 0) OVER (PARTITION BY delivery_id) AS missing_blocks,
    coalesce(mapped, 0)::BIGINT AS mapped_samples
FROM (SELECT delivery_id, unnest(range(max(trial) + 1)) AS trial FROM gaze GROUP BY delivery_id)
JOIN (SELECT DISTINCT delivery_id, block FROM judged) USING (delivery_id)
JOIN (SELECT delivery_id, perc AS overall_perc FROM counted WHERE block IS NULL) USING (delivery_id)
LEFT JOIN (SELECT delivery_id, sum(samples) AS mapped FROM dense GROUP BY ALL) USING (delivery_id)
LEFT JOIN counted USING (delivery_id, trial, block)
