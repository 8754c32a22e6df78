-- Normalised pupil size per cell of the stimulus map.
-- builds on: dense_cells
SELECT session_id, eye, cell_id, hex_x, hex_y, norm_med AS pupil_med, norm_sd AS pupil_sd
FROM dense_cells
WHERE grid = 'stimulus'
