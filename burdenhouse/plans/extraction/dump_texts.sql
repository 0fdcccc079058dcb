-- Each dump file decoded, without the bytes that belong to no valid UTF-8 sequence.
SELECT file_id, country_code, octet_length(content) AS size_bytes,
       decode(unhex(regexp_replace(
           hex(content),
           '((?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
           || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+)|..',
           '\1', 'g'))) AS text
FROM dump_files
