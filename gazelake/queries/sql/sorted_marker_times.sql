-- The logged marker times beside the sorted ones.
-- builds on: logged_markers
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY session_id ORDER BY row_no, block_pos) AS position,
        row_number() OVER (PARTITION BY session_id ORDER BY marker_ms, row_no, block_pos) AS sorted_position
    FROM logged_markers
    WHERE marker_ms IS NOT NULL
)
SELECT
    a.session_id, a.position, a.row_no, a.block, a.marker_ms,
    b.marker_ms AS sorted_ms,
    a.marker_ms = b.marker_ms AS in_place
FROM numbered a
JOIN numbered b ON a.session_id = b.session_id AND a.position = b.sorted_position
