-- uses: typed_dump_rows, swe_pair_codes
WITH years AS (
    SELECT fields[1] AS source_year_id, last(year ORDER BY file_id, row_no) AS year
    FROM typed_dump_rows WHERE table_name = 'rok' AND NOT short GROUP BY ALL
)
SELECT pair, 'SWE' AS country_code, if(fields[5] = '1', 'M', 'F') AS sex_code,
       'ALL' AS age_group_code, years.year, sum(measure) AS total_deaths,
       sum(measure) * any_value(fraction) AS attributable_deaths, source_year_id
FROM typed_dump_rows
JOIN swe_pair_codes ON fields[3] = disease_id::VARCHAR
JOIN years ON fields[2] = source_year_id
WHERE table_name = 'disease_data' AND NOT short AND fields[5] IN ('1', '2') AND measure > 0
  AND years.year BETWEEN 2013 AND 2023
GROUP BY ALL
