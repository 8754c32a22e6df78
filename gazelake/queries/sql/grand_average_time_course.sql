-- The mean of the participants' courses.
-- builds on: participant_courses
SELECT
    cohort,
    trial_type,
    epoch,
    count(*) AS participant_count,
    sum(trials)::BIGINT AS trial_count,
    avg(dilation) AS mean_dilation,
    stddev_samp(dilation) / sqrt(count(*)) AS sem
FROM participant_courses
LEFT JOIN participants USING (participant_id)
GROUP BY ALL
