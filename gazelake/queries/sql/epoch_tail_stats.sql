-- The rows left over after the last full epoch of each trial.
-- builds on: epoch_assign
SELECT
    session_id,
    trial,
    count(*) AS n,
    max(timestamp_ms) - min(timestamp_ms) AS span_ms,
    count(*) FILTER (is_tail) AS num_na,
    max(epoch) FILTER (NOT is_tail) AS max_epoch,
    max_epoch + (num_na > 100)::INT AS na_rep
FROM epoch_assign
GROUP BY session_id, trial
