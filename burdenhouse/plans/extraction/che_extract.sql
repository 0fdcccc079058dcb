-- uses: che_estimates
SELECT pair, 'CHE' AS country_code, sex_code, age_group_code, year,
       sum(deaths) FILTER (export_kind = 'total') AS total_deaths,
       coalesce(sum(deaths) FILTER (export_kind = 'attributable'), 0) AS attributable_deaths
FROM che_estimates
GROUP BY ALL
HAVING total_deaths IS NOT NULL
