-- The add-one unigram scores against which the language model is measured.
-- uses: document_words
WITH tokens AS (
    SELECT row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM document_words
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
