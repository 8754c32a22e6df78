-- The 200 ms epoch of every stimulus row.
-- builds on: stimulus_epochs
SELECT session_id, timestamp_ms, row_no, trial, epoch, is_tail FROM stimulus_epochs WHERE stim_w = 200
