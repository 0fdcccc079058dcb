-- Every insert statement, and whether it is ignored.
-- uses: dump_texts
WITH statements AS (
    SELECT file_id, country_code, unnest(pieces) AS statement,
           generate_subscripts(pieces, 1) AS statement_no
    FROM (SELECT *, string_split(text, ';') AS pieces FROM dump_texts)
),
parts AS (
    SELECT * EXCLUDE (statement), unnest(regexp_extract(
        statement, '(?is)INSERT INTO (?:`(\w+)`|(?:public\.)?(\w+)\b).*?VALUES(.*)',
        ['quoted', 'bare', 'body']))
    FROM statements
)
SELECT file_id, country_code, statement_no, lower(quoted || bare) AS table_name, body,
       bare <> '' AND bool_or(quoted <> '') OVER (PARTITION BY file_id, lower(quoted || bare))
           AS ignored
FROM parts
WHERE quoted || bare <> ''
