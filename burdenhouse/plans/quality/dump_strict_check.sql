-- uses: typed_dump_rows
SELECT file_id, row_no, 'measure' AS field, country_code, table_name, measure_text AS raw_text
FROM typed_dump_rows
WHERE NOT short AND measure IS NULL
  AND (country_code <> 'SWE' OR table_name = 'disease_data' AND fields[5] IN ('1', '2')
       OR table_name = 'faktor_data' AND fields[3] IN ('1', '2'))
UNION ALL
SELECT file_id, row_no, 'year', country_code, table_name, year_text
FROM typed_dump_rows
WHERE NOT short AND year IS NULL
  AND (country_code = 'DEU' AND fields[2] ILIKE '%male%'
       OR table_name = 'fact_disease' AND fields[2] = '1' AND fields[6] = '1'
       OR table_name = 'fact_disease_risk' AND fields[2] = '1' AND fields[7] = '1')
