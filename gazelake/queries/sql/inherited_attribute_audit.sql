-- The combined rows that have an attribute which their own log row lacks.
-- builds on: combine_recording, trial_markers
SELECT session_id, row_no, attribute, trial, count(*) AS samples
FROM (
    SELECT
        session_id,
        row_no,
        c.trial,
        unnest([
            if(m.stimuli IS NULL AND c.stimuli IS NOT NULL, 'stimuli', NULL),
            if(m.trial_type IS NULL AND c.trial_type IS NOT NULL, 'trial_type', NULL),
            if(m.correct_ans IS NULL AND c.correct_ans IS NOT NULL, 'correct_ans', NULL),
            if(m.key_resp_corr IS NULL AND c.key_resp_corr IS NOT NULL, 'key_resp_corr', NULL),
            if(m.key_resp_rt IS NULL AND c.key_resp_rt IS NOT NULL, 'key_resp_rt', NULL)
        ]) AS attribute
    FROM combine_recording c
    JOIN trial_markers m USING (session_id, row_no, block)
)
WHERE attribute IS NOT NULL
GROUP BY ALL
