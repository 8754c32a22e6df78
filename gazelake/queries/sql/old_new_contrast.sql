-- The paired t statistic of old against new pictures per epoch.
-- builds on: participant_courses
SELECT
    epoch,
    count(*) AS participant_count,
    avg(seen.dilation - unseen.dilation) AS mean_diff,
    stddev_samp(seen.dilation - unseen.dilation) AS sd_diff,
    if(sd_diff >= 1e-12, mean_diff / (sd_diff / sqrt(participant_count)), NULL) AS t
FROM participant_courses seen
JOIN participant_courses unseen USING (participant_id, epoch)
WHERE seen.trial_type = 'old' AND unseen.trial_type = 'new'
GROUP BY epoch
