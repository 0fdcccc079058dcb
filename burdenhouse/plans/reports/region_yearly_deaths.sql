-- Men's and women's deaths per region, pair and year.
SELECT region_id, pair, year_id + 2012 AS year, sum(total_deaths)::DECIMAL(25, 2) AS deaths
FROM fact_burden
WHERE sex_id IN (1, 2) AND year_id BETWEEN 1 AND 11
  AND region_id IS NOT NULL AND total_deaths IS NOT NULL
GROUP BY ALL
