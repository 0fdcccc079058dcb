-- uses: typed_dump_rows, csv_landing, national_records
SELECT country_code, 'parsed' AS stage, table_name AS subject, count(row_no) AS row_count
FROM dumped_tables LEFT JOIN typed_dump_rows USING (country_code, table_name)
GROUP BY ALL
UNION ALL
SELECT 'CHE', 'filtered', export_kind, count(line_no) FILTER (
    measure_name = 'Deaths' AND metric_name = 'Number' AND year BETWEEN 2013 AND 2023
    AND sex_name IN ('Male', 'Female'))
FROM (VALUES ('total'), ('attributable')) AS kinds(export_kind)
LEFT JOIN csv_files USING (export_kind)
LEFT JOIN csv_landing USING (file_id)
GROUP BY export_kind
UNION ALL
SELECT country_code, 'extracted', pair, count(year)
FROM (SELECT pair, unnest(['USA', 'DEU', 'SWE', 'CHE']) AS country_code FROM swe_pair_codes)
LEFT JOIN national_records USING (pair, country_code)
GROUP BY country_code, pair
