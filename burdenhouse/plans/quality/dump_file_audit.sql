-- uses: dump_texts, dump_inserts, dump_rows
SELECT file_id, size_bytes, size_bytes - strlen(text) AS invalid_bytes,
       (SELECT count(*) FROM dump_inserts WHERE file_id = f.file_id AND NOT ignored)
           AS used_inserts,
       (SELECT count(*) FROM dump_inserts WHERE file_id = f.file_id AND ignored) AS ignored_inserts,
       (SELECT count(*) FROM dump_inserts
        WHERE file_id = f.file_id AND NOT ignored AND NOT regexp_matches(body, '\)[\s\v]*$'))
           AS cut_inserts,
       (SELECT count(*) FROM dump_rows WHERE file_id = f.file_id) AS parsed_rows
FROM dump_texts AS f
