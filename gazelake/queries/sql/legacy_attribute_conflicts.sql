-- The attributes that change during a stimulus.
-- builds on: legacy_prepare_samples
WITH readings AS (
    SELECT
        session_id,
        trial,
        timestamp_ms,
        unnest(['stimuli', 'group_label', 'key_resp_rt', 'key_resp_corr', 'correct_ans']) AS attribute,
        unnest([stimuli, group_label, key_resp_rt::VARCHAR, key_resp_corr::VARCHAR, correct_ans]) AS value
    FROM legacy_prepare_samples
    WHERE block = 'stimulustime'
)
SELECT
    session_id,
    trial,
    attribute,
    count(DISTINCT [value]) AS distinct_values,
    min(timestamp_ms) FILTER (value IS DISTINCT FROM opening) AS first_change_ms
FROM (
    SELECT *, first_value(value) OVER (PARTITION BY session_id, trial, attribute ORDER BY timestamp_ms) AS opening
    FROM readings
)
GROUP BY ALL
HAVING distinct_values > 1
