-- Each document's text, with A to Z lower-cased beside it, and its words between white space.
SELECT row_number() OVER (ORDER BY doc_id, text, source) AS row_no, doc_id, source,
       coalesce(text, '') AS whole,
       translate(whole, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
       regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
FROM documents
