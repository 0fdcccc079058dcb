-- uses: typed_dump_rows, usa_pair_codes, usa_age_groups, deu_pair_tables, swe_pair_codes
-- uses: che_estimates
WITH usa AS (
    SELECT pair, ['M', 'F', 'B'][try_cast(fields[3] AS INTEGER)] AS sex_code, age_group_code, year,
           if(table_name = 'fact_disease', 'total', 'attributable') AS role, file_id, measure
    FROM typed_dump_rows
    JOIN usa_age_groups ON fields[4] = age_id::VARCHAR
    JOIN usa_pair_codes ON fields[5] = cause_id::VARCHAR
    WHERE NOT short AND measure IS NOT NULL AND year BETWEEN 2014 AND 2023
      AND fields[2] = '1' AND fields[3] IN ('1', '2', '3')
      AND (table_name = 'fact_disease' AND fields[6] = '1'
           OR table_name = 'fact_disease_risk' AND fields[6] = risk_id::VARCHAR AND fields[7] = '1')
    QUALIFY bool_or(table_name = 'fact_disease_risk')
        OVER (PARTITION BY cause_id, fields[3], age_group_code, year)
),
deu AS (
    SELECT *, if(fields[2] ILIKE '%female%', 'F', 'M') AS sex_code
    FROM typed_dump_rows
    WHERE country_code = 'DEU' AND NOT short AND measure IS NOT NULL
      AND year BETWEEN 2013 AND 2023 AND fields[2] ILIKE '%male%'
),
rates AS (
    SELECT pair, sex_code, year, file_id, measure
    FROM deu JOIN deu_pair_tables ON table_name = rate_table
    QUALIFY row_number() OVER (
        PARTITION BY pair, sex_code, year ORDER BY file_id DESC, row_no DESC) = 1
),
years AS (
    SELECT fields[1] AS year_id, last(year ORDER BY file_id, row_no) AS year
    FROM typed_dump_rows WHERE table_name = 'rok' AND NOT short GROUP BY ALL
),
used AS (
    SELECT 'USA' AS country_code, * FROM usa
    UNION ALL
    SELECT 'DEU', pair, sex_code, 'ALL', year, 'rate', file_id, measure FROM rates
    UNION ALL
    SELECT 'DEU', pair, sex_code, 'ALL', year, 'population', deu.file_id, deu.measure
    FROM deu JOIN rates USING (sex_code, year) WHERE table_name = 'population'
    UNION ALL
    SELECT 'SWE', pair, if(fields[5] = '1', 'M', 'F'), 'ALL', years.year, 'total', file_id, measure
    FROM typed_dump_rows
    JOIN swe_pair_codes ON fields[3] = disease_id::VARCHAR
    JOIN years ON fields[2] = year_id
    WHERE table_name = 'disease_data' AND NOT short AND fields[5] IN ('1', '2') AND measure > 0
      AND years.year BETWEEN 2013 AND 2023
    UNION ALL
    SELECT 'CHE', pair, sex_code, age_group_code, year, export_kind, file_id, deaths
    FROM che_estimates
    QUALIFY bool_or(export_kind = 'total') OVER (PARTITION BY pair, sex_code, age_group_code, year)
)
SELECT pair, used.country_code, sex_code, age_group_code, year, role, used.file_id,
       if(used.country_code = 'CHE', c.path, d.path) AS path,
       count(*) AS source_rows, sum(measure) AS value_sum
FROM used
LEFT JOIN dump_files AS d ON d.file_id = used.file_id
LEFT JOIN csv_files AS c ON c.file_id = used.file_id
GROUP BY ALL
