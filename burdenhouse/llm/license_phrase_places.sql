-- Where the base phrases of the licence scan stand word for word.
-- uses: document_words
WITH cut AS (
    SELECT row_no, doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM document_words
),
placed AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM cut),
ahead AS (
    SELECT row_no, place, string_agg(word, ' ') OVER next_four || ' ' AS wording FROM placed
    WINDOW next_four AS (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
found AS (
    SELECT row_no, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT name, ',' ORDER BY name) AS base_labels
    FROM ahead
    JOIN (VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
                 ('cc by nc ', 'cc-by-nc')) AS phrases(phrase, name) ON starts_with(wording, phrase)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM cut LEFT JOIN found USING (row_no)
