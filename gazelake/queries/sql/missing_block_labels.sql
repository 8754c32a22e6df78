-- The trials with a block that has rows but no gaze.
-- builds on: tracking_by_trial
SELECT
    session_id,
    trial,
    CASE
        WHEN tracked_fixation + tracked_stimulus = 0 THEN 'everything'
        WHEN tracked_stimulus > 0 THEN 'fixation'
        WHEN tracked_fixation > 0 THEN 'stimulus'
    END AS missing
FROM tracking_by_trial
WHERE tracked_fixation = 0 OR tracked_stimulus = 0
