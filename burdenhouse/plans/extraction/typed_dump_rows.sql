-- Rows of the source tables from their own country's files; null marks an unreadable field.
-- uses: dump_rows, dumped_tables
SELECT file_id, row_no, country_code, table_name, fields, len(fields) < fewest AS short,
       fields[year_at] AS year_text, fields[measure_at] AS measure_text,
       CASE WHEN regexp_full_match(year_text, '[\s\v]*[+-]?\d{1,9}[\s\v]*')
            THEN try_cast(year_text AS INTEGER)
       END AS year,
       CASE WHEN measure_text = 'NULL' OR (measure_text = '' AND country_code <> 'DEU') THEN 0
            WHEN regexp_full_match(
                measure_text, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                THEN try_cast(measure_text AS DOUBLE)
       END AS measure
FROM dump_rows
JOIN dump_files USING (file_id)
JOIN dumped_tables USING (country_code, table_name)
