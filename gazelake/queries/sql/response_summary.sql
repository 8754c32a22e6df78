-- Answers and dilation per session and trial type.
-- builds on: trial_markers, trial_pupil_response
SELECT
    session_id,
    a.trial_type,
    count(*) AS trials,
    count(is_right) AS answered,
    avg(is_right::INT) AS accuracy,
    median(key_resp_rt) FILTER (is_right) AS median_rt,
    avg(mean_dilation) FILTER (is_right) AS dilation_right,
    avg(mean_dilation) FILTER (NOT is_right) AS dilation_wrong
FROM (
    SELECT *, if(key_resp_rt IS NULL, NULL, key_resp_corr IS NOT DISTINCT FROM 1) AS is_right
    FROM trial_markers
    QUALIFY row_number() OVER (PARTITION BY session_id, trial ORDER BY row_no DESC) = 1
) a
LEFT JOIN trial_pupil_response USING (session_id, trial)
GROUP BY ALL
