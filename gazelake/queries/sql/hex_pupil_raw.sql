-- Raw pupil size per cell of the stimulus map.
-- builds on: dense_cells
SELECT session_id, eye, cell_id, hex_x, hex_y, pupil_med, pupil_sd FROM dense_cells WHERE grid = 'stimulus'
