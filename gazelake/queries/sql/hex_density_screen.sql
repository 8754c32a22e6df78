-- Each eye's screen map.
-- builds on: dense_cells
SELECT session_id, eye, cell_id, hex_x, hex_y, count, hex_ncount FROM dense_cells WHERE grid = 'screen'
