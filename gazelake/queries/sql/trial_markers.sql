-- One row per block start of every logged trial.
-- builds on: logged_markers
SELECT * FROM logged_markers WHERE trial IS NOT NULL
