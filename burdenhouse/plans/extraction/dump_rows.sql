-- uses: dump_inserts
WITH tuples AS (
    SELECT file_id, statement_no, table_name, unnest(texts) AS text,
           generate_subscripts(texts, 1) AS tuple_no
    FROM (
        SELECT *, regexp_extract_all(body, '(?s)\((.*?)\)(?:,|[\s\v]*$)', 1) AS texts
        FROM dump_inserts
        WHERE NOT ignored
    )
),
-- A semicolon cannot occur in a row, so it can mark the row's end.
pieces AS (
    SELECT *, regexp_extract_all(text || ';', $$(?:\\'|[^,';]|'(?:\\'|[^';])*'?)*[,;]$$) AS raw
    FROM tuples
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY statement_no, tuple_no) AS row_no,
       table_name,
       [trim(regexp_replace(field[:-2], '^[\s\v]+|[\s\v]+$', '', 'g'), '''')
        FOR field IN raw IF field <> ';'] AS fields
FROM pieces
