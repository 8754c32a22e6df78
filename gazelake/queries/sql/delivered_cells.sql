-- Every cell of every delivered file, unquoted and unpadded, with its column's clean name. Record 0 is the header.
WITH logs AS (
    SELECT delivery_id, list_filter(
        regexp_extract_all(
            regexp_replace(log_csv, '^\x{FEFF}', ''),
            '((?:"(?:[^"]|"")*"?)?[^,\n]*?(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*?)*)(?:\r?\n|$)',
            1
        ),
        lambda record: record <> ''
    ) AS records
    FROM deliveries
),
records AS (
    SELECT delivery_id, 'log' AS kind, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM logs
    UNION
    SELECT delivery_id, 'samples', line_no - 1, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text)
    FROM delivery_lines SEMI JOIN deliveries USING (delivery_id)
),
fields AS (
    SELECT delivery_id, kind, record_no, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field
    FROM (SELECT *, regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS fields FROM records)
    WHERE record <> ''
),
cells AS (
    SELECT * EXCLUDE (field), trim(
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
        ' ' || chr(9)
    ) AS cell
    FROM fields
),
headers AS (
    SELECT
        *,
        regexp_replace(regexp_replace(cell, '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g') AS words,
        regexp_replace(coalesce(nullif(lower(trim(words, '_')), ''), position::VARCHAR), '^([0-9])', 'x\1') AS stem
    FROM cells
    WHERE record_no = 0
)
SELECT cells.*, name, width
FROM cells
LEFT JOIN (
    SELECT
        delivery_id, kind, position, count(*) OVER (PARTITION BY delivery_id, kind) AS width,
        concat_ws('_', stem, nullif(rank() OVER (PARTITION BY delivery_id, kind, stem ORDER BY position), 1)) AS name
    FROM headers
) USING (delivery_id, kind, position)
