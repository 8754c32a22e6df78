-- The five markers of every log row, within the trial loop or not.
SELECT
    session_id,
    row_no,
    unnest(['fixation', 'fix_off', 'stimulus', 'stim_off', 'response']) AS block,
    unnest([1, 2, 3, 4, 5]) AS block_pos,
    remember_loop_this_trial_n AS trial,
    unnest([et_fixationtime, et_fix_off, et_stimulustime, et_stim_off, et_responsetime]) AS marker_ms,
    stimuli,
    trial_type,
    correct_ans,
    key_resp_corr,
    if(isfinite(key_resp_rt), key_resp_rt, NULL) AS key_resp_rt
FROM (SELECT DISTINCT * FROM trial_log)
