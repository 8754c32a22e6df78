-- Each delivered log's own markers that have a sample at their very time, and the time of the next such marker.
-- builds on: accepted_cells
SELECT
    delivery_id, record_no AS row_no, position AS marker_pos, trial, whole AS marker_ms,
    regexp_replace(name[4:], 'time', '') AS block,
    lead(whole) OVER (PARTITION BY delivery_id ORDER BY whole, record_no, position) AS next_ms
FROM accepted_cells
SEMI JOIN (SELECT delivery_id, timestamp_ms AS whole FROM accepted_cells) USING (delivery_id, whole)
WHERE trial IS NOT NULL AND starts_with(name, 'et_')
