-- The cells of the records that are loaded, with their value as text, as a number and as a whole number.
-- A sample line has its time, and a log record within the trial loop its trial.
-- builds on: delivered_cells
WITH fitting AS (
    SELECT
        *,
        if(cell NOT IN ('', 'NA'), cell, NULL) AS value,
        if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), cell, NULL) AS numeral,
        nullif(nullif(try_cast(numeral AS DOUBLE), 'Infinity'), '-Infinity') AS number,
        regexp_extract(numeral, '([0-9]*)\.?([0-9]*)(?:[eE](.*))?$', ['units', 'fraction', 'exponent']) AS digits,
        length(rtrim(digits['units'] || digits['fraction'], '0')) AS significant,
        length(digits['units']) + coalesce(try_cast(digits['exponent'] AS DOUBLE), 0) AS point,
        if(significant <= greatest(point, 0), try_cast(try_cast(numeral AS DECIMAL(38, 0)) AS BIGINT), NULL) AS whole
    FROM delivered_cells
    WHERE record_no <> 0
    WINDOW record AS (PARTITION BY delivery_id, kind, record_no)
    QUALIFY count(*) OVER record = max(width) OVER record AND count(value) OVER record > 0
),
keyed AS (
    SELECT
        delivery_id, kind, record_no, position, name, value, number, whole,
        max(whole) FILTER (kind = 'samples' AND name = 'timestamp') OVER record AS timestamp_ms,
        try_cast(max(whole) FILTER (kind = 'log' AND name = 'remember_loop_this_trial_n') OVER record AS INT) AS trial
    FROM fitting
    WINDOW record AS (PARTITION BY delivery_id, kind, record_no)
)
SELECT *
FROM keyed
WHERE kind = 'log' OR timestamp_ms IS NOT NULL
QUALIFY kind = 'log' OR record_no = min(record_no) OVER (PARTITION BY delivery_id, timestamp_ms)
