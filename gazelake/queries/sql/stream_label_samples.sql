-- The labelled samples once both streams have ended.
-- builds on: align_samples_asof
SELECT session_id, timestamp_ms, trial, block, ms_in_block, stimuli, comb_pupil_size FROM align_samples_asof
