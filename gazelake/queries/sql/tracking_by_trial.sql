-- A trial's fixation and stimulus tracking side by side.
-- builds on: tracking_by_block
SELECT
    session_id,
    trial,
    max(n) FILTER (block = 'fixation') AS n_fixation,
    max(tracked) FILTER (block = 'fixation') AS tracked_fixation,
    max(perc) FILTER (block = 'fixation') AS perc_fixation,
    max(n) FILTER (block = 'stimulus') AS n_stimulus,
    max(tracked) FILTER (block = 'stimulus') AS tracked_stimulus,
    max(perc) FILTER (block = 'stimulus') AS perc_stimulus
FROM tracking_by_block
GROUP BY ALL
