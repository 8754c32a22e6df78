-- The columns of each delivery's combined file, two ratios for each pupil size among them, and the skipped samples.
-- builds on: combined_columns
WITH labelled AS (
    SELECT
        delivery_id, timestamp_ms, row_no, marker_pos, trial, block,
        max(number) FILTER (name = 'average_gaze_x') AS x, max(number) FILTER (name = 'average_gaze_y') AS y
    FROM labelled_cells
    GROUP BY ALL
),
fixation AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, trial ORDER BY timestamp_ms DESC, row_no, marker_pos) AS back
    FROM labelled
    WHERE block = 'fixation'
),
resting AS (
    FROM fixation
    WHERE x BETWEEN 0 AND 1920 AND y BETWEEN 0 AND 1080
    QUALIFY row_number() OVER (PARTITION BY delivery_id, trial ORDER BY back) <= 200
),
pupils AS (FROM labelled_cells WHERE name IN ('average_pupil_size', 'left_pupil_size', 'right_pupil_size')),
baselines AS (
    SELECT delivery_id, trial, position, median(number) AS med, avg(number) AS mean
    FROM pupils SEMI JOIN resting USING (delivery_id, timestamp_ms, row_no, marker_pos)
    GROUP BY ALL
),
derived AS (
    SELECT
        delivery_id, 'samples' AS kind, position,
        unnest(['med_', 'mean_']) || replace(saved.name, 'size', 'norm_fix') AS name,
        number / nullif(unnest([med, mean]), 0) AS amount
    FROM pupils
    JOIN (FROM combined_columns WHERE kind = 'samples') saved USING (delivery_id, position)
    LEFT JOIN baselines USING (delivery_id, trial, position)
    UNION ALL
    SELECT delivery_id, 'trial', 1, 'missing_samples', skipped
    FROM labelled
    LEFT JOIN (SELECT delivery_id, trial, max(back) - 200 AS skipped FROM resting GROUP BY ALL)
        USING (delivery_id, trial)
)
FROM combined_columns
UNION ALL
SELECT delivery_id, kind, position, name, count(*), count(amount), sum(amount) FROM derived GROUP BY ALL
