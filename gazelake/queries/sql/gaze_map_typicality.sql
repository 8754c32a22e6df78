-- The cosine between each session's screen map and the sum of the others'.
-- builds on: hex_density_screen
WITH maps AS (FROM hex_density_screen WHERE eye = 'comb'),
sessions AS (SELECT session_id, count(*) AS cells, sqrt(sum(hex_ncount ** 2)) AS length FROM maps GROUP BY ALL),
rest AS (
    SELECT s.session_id, m.cell_id, sum(m.hex_ncount) AS pooled
    FROM sessions s
    JOIN maps m ON m.session_id <> s.session_id
    GROUP BY ALL
)
SELECT session_id, cells, sum(pooled * coalesce(hex_ncount, 0)) / (length * sqrt(sum(pooled ** 2))) AS similarity
FROM sessions
LEFT JOIN rest USING (session_id)
LEFT JOIN maps USING (session_id, cell_id)
GROUP BY session_id, cells, length
