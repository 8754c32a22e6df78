-- The combined eye's fine stimulus map.
-- builds on: dense_cells
SELECT * EXCLUDE (grid, eye) FROM dense_cells WHERE grid = 'fine' AND eye = 'comb'
