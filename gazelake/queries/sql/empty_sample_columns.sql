-- The columns without any value, per session.
-- builds on: clean_samples
SELECT session_id, column_name
FROM (SELECT session_id, count(COLUMNS(* EXCLUDE (session_id, timestamp_ms))) FROM clean_samples GROUP BY session_id)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (session_id)))
WHERE filled = 0
