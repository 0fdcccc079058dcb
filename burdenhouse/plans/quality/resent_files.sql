SELECT source, file_id, path, octet_length(content) AS size_bytes,
       min(file_id) OVER (PARTITION BY source, content) AS first_file_id
FROM (
    SELECT country_code AS source, file_id, path, content FROM dump_files
    UNION ALL
    SELECT export_kind, file_id, path, encode(content) FROM csv_files
)
WHERE size_bytes > 0
QUALIFY file_id > first_file_id
