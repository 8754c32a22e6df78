-- How often each delivered log's own markers run backwards, read record by record and from left to right.
-- builds on: clean_csv_headers, accepted_cells
WITH entries AS (
    SELECT
        delivery_id,
        whole,
        whole < lag(whole IGNORE NULLS) OVER (PARTITION BY delivery_id ORDER BY record_no, position) AS is_backward
    FROM accepted_cells
    WHERE kind = 'log' AND starts_with(name, 'et_')
    QUALIFY count(whole) OVER (PARTITION BY delivery_id, record_no) > 0
),
named AS (
    SELECT delivery_id, list(clean_name ORDER BY position) AS names
    FROM clean_csv_headers
    WHERE kind = 'log' AND starts_with(clean_name, 'et_')
    GROUP BY ALL
)
SELECT
    delivery_id,
    session_id,
    coalesce(names, []) AS marker_columns,
    count(whole) AS markers,
    count(entries.delivery_id) - count(whole) AS null_markers,
    count(*) FILTER (is_backward) AS decreases,
    count(*) FILTER (is_backward) = 0 AS in_order
FROM deliveries LEFT JOIN named USING (delivery_id) LEFT JOIN entries USING (delivery_id)
WHERE log_csv IS NOT NULL
GROUP BY ALL
