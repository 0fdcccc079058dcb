-- uses: typed_dump_rows, usa_pair_codes, usa_age_groups
WITH kept AS (
    SELECT table_name, pair, cause_id, age_group_code, year, sum(measure) AS deaths,
           CASE fields[3] WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE 'B' END AS sex_code
    FROM typed_dump_rows
    JOIN usa_age_groups ON fields[4] = age_id::VARCHAR
    JOIN usa_pair_codes ON fields[5] = cause_id::VARCHAR
    WHERE NOT short AND measure IS NOT NULL AND year BETWEEN 2014 AND 2023
      AND fields[2] = '1' AND fields[3] IN ('1', '2', '3')
      AND (table_name = 'fact_disease' AND fields[6] = '1'
           OR table_name = 'fact_disease_risk' AND fields[6] = risk_id::VARCHAR AND fields[7] = '1')
    GROUP BY ALL
)
SELECT pair, 'USA' AS country_code, sex_code, age_group_code, year,
       coalesce(sum(t.deaths), 0) AS total_deaths, sum(a.deaths) AS attributable_deaths
FROM (FROM kept WHERE table_name = 'fact_disease_risk') AS a
LEFT JOIN (FROM kept WHERE table_name = 'fact_disease') AS t
    USING (pair, cause_id, sex_code, age_group_code, year)
GROUP BY ALL
