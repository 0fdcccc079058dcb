-- The counts behind the quality rules.
-- uses: document_words
WITH placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM document_words
),
windows AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM placed WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place FROM windows QUALIFY count(three) OVER (PARTITION BY row_no, three) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT word_no) AS repeats
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word_no FROM repeated) GROUP BY row_no
),
lined AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_no)
