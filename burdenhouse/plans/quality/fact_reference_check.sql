WITH ids(fact_id, column_name, pair, bad_id, known) AS (
    SELECT fact_id, 'country_id', pair, country_id,
           country_id IN (SELECT country_id FROM dim_country) FROM fact_burden
    UNION ALL
    SELECT fact_id, 'region_id', pair, region_id,
           region_id IN (SELECT region_id FROM dim_region) FROM fact_burden
    UNION ALL
    SELECT fact_id, 'sex_id', pair, sex_id, sex_id BETWEEN 1 AND 3 FROM fact_burden
    UNION ALL
    SELECT fact_id, 'age_group_id', pair, age_group_id, age_group_id BETWEEN 1 AND 5
    FROM fact_burden
    UNION ALL
    SELECT fact_id, 'year_id', pair, year_id, year_id BETWEEN 1 AND 11 FROM fact_burden
)
SELECT fact_id, column_name, pair, if(bad_id IS NULL, 'null', 'unknown') AS problem, bad_id
FROM ids
WHERE known IS NOT TRUE
