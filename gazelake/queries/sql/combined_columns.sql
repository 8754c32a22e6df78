-- The attributes and measures that each delivery's combined file keeps, and what they hold.
-- builds on: labelled_cells, empty_column_profile
WITH attributes AS (
    SELECT delivery_id, record_no AS row_no, position, name, value
    FROM accepted_cells
    WHERE trial IS NOT NULL
    WINDOW log AS (PARTITION BY delivery_id)
    QUALIFY NOT starts_with(name, 'et_') AND name <> 'remember_loop_this_trial_n' AND (
        regexp_matches(name, 'et_|key|_rt|correct')
        OR position BETWEEN min(position) FILTER (name IN ('stimuli', 'remember_loop_this_trial_n')) OVER log
            AND max(position) FILTER (name IN ('stimuli', 'remember_loop_this_trial_n')) OVER log
    )
),
inherited AS (
    SELECT delivery_id, row_no, marker_pos, position, name, last_value(value IGNORE NULLS) OVER so_far AS value
    FROM matched_own_markers JOIN attributes USING (delivery_id, row_no)
    WINDOW so_far AS (PARTITION BY delivery_id, position ORDER BY marker_ms, row_no, marker_pos)
),
saved AS (
    SELECT delivery_id, 'log' AS kind, inherited.position, inherited.name, value IS NOT NULL AS filled, NULL AS amount
    FROM labelled_cells sample JOIN inherited USING (delivery_id, row_no, marker_pos)
    WHERE sample.name = 'timestamp'
    UNION ALL
    SELECT
        delivery_id, 'samples', position, regexp_replace(name, 'average', 'comb'), number IS NOT NULL,
        if(regexp_matches(name, 'in_blink|in_saccade'), (number <> 0)::DOUBLE, number)
    FROM labelled_cells
    WHERE NOT starts_with(name, 'ip') AND name NOT IN (
        'timestamp', 'recording_session_label', 'data_file', 'eye_tracked', 'sample_index', 'sample_message',
        'trial_index', 'trial_label', 'trial_start_time'
    )
)
SELECT
    delivery_id, kind, position, name,
    count(*) AS row_count, count(*) FILTER (filled) AS filled_rows, sum(amount) AS value_sum
FROM saved SEMI JOIN (FROM empty_column_profile WHERE NOT is_empty) USING (delivery_id, kind, position)
GROUP BY ALL
