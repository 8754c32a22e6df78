-- Linear interpolation across short losses of pupil size.
-- builds on: clean_samples
SELECT
    session_id,
    timestamp_ms,
    before_ms,
    after_ms,
    CASE WHEN after_ms - before_ms <= 250 THEN
        (size_before * (after_ms - timestamp_ms) + size_after * (timestamp_ms - before_ms)) / (after_ms - before_ms)
    END AS pupil_size
FROM (
    SELECT
        *,
        lag(if(comb_pupil_size > 0, timestamp_ms, NULL) IGNORE NULLS) OVER recording AS before_ms,
        lead(if(comb_pupil_size > 0, timestamp_ms, NULL) IGNORE NULLS) OVER recording AS after_ms,
        lag(if(comb_pupil_size > 0, comb_pupil_size, NULL) IGNORE NULLS) OVER recording AS size_before,
        lead(if(comb_pupil_size > 0, comb_pupil_size, NULL) IGNORE NULLS) OVER recording AS size_after
    FROM clean_samples
    WINDOW recording AS (PARTITION BY session_id ORDER BY timestamp_ms)
)
WHERE (comb_pupil_size > 0) IS NOT TRUE
