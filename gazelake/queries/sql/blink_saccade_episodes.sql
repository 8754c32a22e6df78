-- Runs of flagged samples per eye and kind.
-- builds on: clean_samples
WITH channels AS (
    SELECT *, unnest(['blink', 'saccade']) AS kind, coalesce(unnest([blink, saccade]), false) AS is_flagged
    FROM (
        SELECT
            session_id,
            timestamp_ms,
            unnest(['comb', 'left', 'right']) AS eye,
            unnest([comb_gaze_x, left_gaze_x, right_gaze_x]) AS x,
            unnest([comb_gaze_y, left_gaze_y, right_gaze_y]) AS y,
            unnest([comb_in_blink, left_in_blink, right_in_blink]) AS blink,
            unnest([comb_in_saccade, left_in_saccade, right_in_saccade]) AS saccade
        FROM clean_samples
    )
),
linked AS (
    SELECT *, lag(is_flagged) OVER channel AND timestamp_ms - lag(timestamp_ms) OVER channel <= 10 AS continues
    FROM channels
    WINDOW channel AS (PARTITION BY session_id, eye, kind ORDER BY timestamp_ms)
),
runs AS (
    SELECT *, count_if(continues IS NOT TRUE) OVER (PARTITION BY session_id, eye, kind ORDER BY timestamp_ms) AS run
    FROM linked
    WHERE is_flagged
)
SELECT
    session_id,
    eye,
    kind,
    min(timestamp_ms) AS start_ms,
    max(timestamp_ms) AS end_ms,
    count(*) AS samples,
    CASE WHEN kind = 'saccade' THEN sqrt(
        (arg_max_null(x, timestamp_ms) - arg_min_null(x, timestamp_ms)) ** 2
        + (arg_max_null(y, timestamp_ms) - arg_min_null(y, timestamp_ms)) ** 2
    ) END AS amplitude
FROM runs
GROUP BY session_id, eye, kind, run
