-- Each pupil map held within the middle 60 percent of its range.
-- builds on: dense_cells
SELECT
    *,
    0.8 * min(value) OVER one_map + 0.2 * max(value) OVER one_map AS limit_low,
    0.2 * min(value) OVER one_map + 0.8 * max(value) OVER one_map AS limit_high,
    if(value IS NULL, NULL, least(greatest(value, limit_low), limit_high)) AS clamped
FROM (
    SELECT
        session_id,
        eye,
        unnest(['raw', 'raw', 'normalized', 'normalized']) AS measure,
        unnest(['pupil_med', 'pupil_sd', 'pupil_med', 'pupil_sd']) AS statistic,
        cell_id,
        unnest([pupil_med, pupil_sd, norm_med, norm_sd]) AS value
    FROM dense_cells
    WHERE grid = 'stimulus'
)
WINDOW one_map AS (PARTITION BY session_id, eye, measure, statistic)
