-- The legacy stimulus rows with their epochs.
-- builds on: legacy_prepare_samples
WITH offsets AS (
    SELECT
        *,
        timestamp_ms - min(timestamp_ms) OVER whole_trial AS d,
        (max(timestamp_ms) OVER whole_trial - min(timestamp_ms) OVER whole_trial) // stim_w AS full_epochs
    FROM (SELECT *, 200 AS stim_w FROM legacy_prepare_samples WHERE block = 'stimulustime')
    WINDOW whole_trial AS (PARTITION BY stim_w, session_id, trial)
),
bins AS (
    SELECT
        *,
        CASE WHEN full_epochs = 0 THEN 1 WHEN d <= full_epochs * stim_w THEN least(d // stim_w + 1, full_epochs) END AS bin
    FROM offsets
)
SELECT
    *,
    bin IS NULL AS is_tail,
    coalesce(bin, max(bin) OVER whole_trial + (count_if(bin IS NULL) OVER whole_trial > stim_w / 2)::INT)::INT AS epoch
FROM bins
WINDOW whole_trial AS (PARTITION BY stim_w, session_id, trial)
