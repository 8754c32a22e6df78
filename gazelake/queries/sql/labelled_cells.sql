-- The cells of each delivered sample under every marker that labels it, without the off blocks.
-- builds on: accepted_cells, matched_own_markers
SELECT marker.*, timestamp_ms, position, name, number
FROM matched_own_markers marker
JOIN accepted_cells cell
    ON cell.delivery_id = marker.delivery_id
    AND timestamp_ms >= marker_ms
    AND (timestamp_ms = marker_ms OR timestamp_ms < next_ms OR next_ms IS NULL)
WHERE NOT contains(block, 'off')
