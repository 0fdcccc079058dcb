-- uses: national_records
WITH facts AS (
    SELECT 'fact_' || pair AS fact_table, loading_order,
           list_position(['CHE', 'DEU', 'SWE', 'USA'], country_code) AS country_id,
           list_position(['M', 'F', 'B'], sex_code) AS sex_id,
           list_position(['0-14', '15-49', '50-69', '70+', 'ALL'], age_group_code) AS age_group_id,
           year - 2012 AS year_id,
           try_cast(total_deaths::VARCHAR AS DECIMAL(15, 2)) AS total_deaths,
           try_cast(attributable_deaths::VARCHAR AS DECIMAL(15, 2)) AS attributable_deaths
    FROM national_records
)
SELECT fact_table,
       row_number() OVER (
           PARTITION BY fact_table ORDER BY loading_order, sex_id, age_group_id, year_id
       ) AS fact_id,
       * EXCLUDE (fact_table, loading_order)
FROM facts
WHERE NOT EXISTS (
    SELECT 1 FROM facts
    GROUP BY fact_table, country_id, sex_id, age_group_id, year_id
    HAVING count(*) > 1 OR count(total_deaths + attributable_deaths) = 0
)
