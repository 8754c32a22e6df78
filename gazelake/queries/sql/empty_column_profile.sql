-- How many usable records of its own file fill each column.
-- builds on: clean_csv_headers, accepted_cells
SELECT
    delivery_id, kind, position, clean_name,
    count(record_no) AS records, count(value) AS filled_cells, count(value) = 0 AS is_empty
FROM clean_csv_headers
LEFT JOIN (FROM accepted_cells WHERE kind = 'samples' OR trial IS NOT NULL) USING (delivery_id, kind, position)
GROUP BY ALL
