-- How often a marker is earlier than the one logged before it.
-- builds on: logged_markers
SELECT
    session_id,
    count(marker_ms) AS markers,
    count(*) FILTER (marker_ms IS NULL AND markers_in_row > 0) AS null_markers,
    count(*) FILTER (marker_ms < previous_ms) AS decreases,
    decreases = 0 AS in_order
FROM (
    SELECT
        *,
        count(marker_ms) OVER (PARTITION BY session_id, row_no) AS markers_in_row,
        lag(marker_ms IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY row_no, block_pos) AS previous_ms
    FROM logged_markers
)
GROUP BY session_id
