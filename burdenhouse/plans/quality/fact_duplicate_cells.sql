SELECT pair, country_id, region_id, sex_id, age_group_id, year_id, count(*) AS facts,
       min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
       count(DISTINCT [total_deaths, attributable_deaths]) > 1 AS conflicting
FROM fact_burden
WHERE COLUMNS('_id$') IS NOT NULL
GROUP BY ALL
HAVING facts > 1
