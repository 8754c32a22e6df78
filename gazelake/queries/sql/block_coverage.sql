-- The samples of every logged block against the time from its marker to the next.
-- builds on: trial_markers, tracking_by_block, sample_clock_audit
WITH ended AS (
    SELECT *, lead(marker_ms) OVER (PARTITION BY session_id ORDER BY marker_ms NULLS LAST, row_no, block_pos) AS end_ms
    FROM trial_markers
),
logged AS (
    SELECT
        session_id, trial, block, count(marker_ms) AS markers,
        if(count(end_ms) = count(marker_ms), try_cast(sum(end_ms::HUGEINT - marker_ms) AS BIGINT), NULL) AS logged_ms
    FROM ended
    WHERE trial >= 0 AND block <> 'response' AND NOT contains(block, 'off')
    GROUP BY session_id, trial, block
),
counted AS (
    SELECT logged.*, period_ms, logged_ms // period_ms AS expected, coalesce(n, 0) AS n, coalesce(tracked, 0) AS tracked
    FROM logged
    LEFT JOIN tracking_by_block USING (session_id, trial, block)
    LEFT JOIN sample_clock_audit USING (session_id)
)
SELECT
    * EXCLUDE (markers),
    round_even(10000 * n / nullif(expected, 0), 0) / 100 AS recorded_pct,
    round_even(10000 * tracked / nullif(expected, 0), 0) / 100 AS tracked_pct,
    CASE
        WHEN markers = 0 THEN 'unmarked'
        WHEN n = 0 THEN 'absent'
        WHEN expected IS NULL THEN 'unmeasured'
        WHEN expected - n > 1 + expected * 0.05::DOUBLE THEN 'short'
        WHEN n - expected > 1 + expected * 0.05::DOUBLE THEN 'overrun'
        ELSE 'complete'
    END AS status
FROM counted
