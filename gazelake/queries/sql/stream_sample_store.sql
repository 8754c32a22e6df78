-- The stored samples once all have arrived.
-- builds on: clean_samples
SELECT * FROM clean_samples
