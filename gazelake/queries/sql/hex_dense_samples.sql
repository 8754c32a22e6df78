-- The stimulus rows in the dense cells of the combined eye's map.
-- builds on: binned_gaze, dense_cells
SELECT
    session_id, timestamp_ms, row_no, trial, comb_gaze_x, comb_gaze_y, comb_pupil_size,
    cell_id, c.hex_x, c.hex_y, count, hex_ncount
FROM binned_gaze
JOIN dense_cells c USING (grid, session_id, eye, cell_id)
WHERE grid = 'stimulus' AND eye = 'comb'
