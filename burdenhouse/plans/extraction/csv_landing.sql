WITH lines AS (
    SELECT file_id, unnest(kept) AS line, generate_subscripts(kept, 1) - 1 AS line_no
    FROM (
        SELECT file_id,
               [line FOR line IN
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                IF line <> ''] AS kept
        FROM csv_files
    )
),
fielded AS (
    SELECT file_id, line_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM lines
),
cells AS (
    SELECT file_id, body.line_no, wanted,
           body.fields[coalesce(
               list_position(head.fields, if(wanted = 'risk_id', 'rei_id', wanted)),
               list_position(head.fields, wanted))] AS raw,
           CASE WHEN raw IN ('', 'NA', 'NULL') THEN NULL
                WHEN wanted LIKE '%name' THEN raw
                WHEN regexp_full_match(raw, '[\s\v]*[+-]?\d{1,9}[\s\v]*') THEN raw
                WHEN wanted = 'val' AND regexp_full_match(
                    raw, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') THEN raw
           END AS text
    FROM fielded AS body
    JOIN (
        SELECT *, unnest(['location_name', 'measure_name', 'metric_name', 'sex_id', 'sex_name',
                          'age_id', 'age_name', 'cause_id', 'cause_name', 'risk_id', 'rei_name',
                          'year', 'val']) AS wanted
        FROM fielded WHERE line_no = 0
    ) AS head USING (file_id)
    WHERE body.line_no > 0
)
SELECT file_id, line_no,
       line['location_name'] AS location_name, line['measure_name'] AS measure_name,
       line['metric_name'] AS metric_name,
       line['sex_id']::INTEGER AS sex_id, line['sex_name'] AS sex_name,
       line['age_id']::INTEGER AS age_id, line['age_name'] AS age_name,
       line['cause_id']::INTEGER AS cause_id, line['cause_name'] AS cause_name,
       line['risk_id']::INTEGER AS risk_id, line['rei_name'] AS rei_name,
       line['year']::INTEGER AS year, line['val']::DOUBLE AS val
FROM (
    SELECT file_id, line_no, map_from_entries(list((wanted, text))) AS line FROM cells GROUP BY ALL
)
