-- Each picture's mean dilation, with and without the effect of luminance.
-- builds on: trial_pupil_response
WITH shown AS (
    SELECT
        stimuli,
        category,
        if(isfinite(p.luminance), p.luminance, NULL) AS luminance,
        count(trial) AS trials,
        count(DISTINCT session_id) AS session_count,
        avg(mean_dilation) AS mean_dilation
    FROM pictures p
    LEFT JOIN trial_pupil_response USING (stimuli)
    GROUP BY ALL
),
line AS (
    SELECT regr_slope(mean_dilation, luminance) AS slope, avg(luminance) AS mean_luminance
    FROM shown
    WHERE mean_dilation IS NOT NULL
    HAVING count(DISTINCT luminance) > 1
)
SELECT *, mean_dilation - (SELECT slope FROM line) * (luminance - (SELECT mean_luminance FROM line)) AS adjusted_dilation
FROM shown
