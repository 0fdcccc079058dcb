WITH sums AS (
    SELECT region_id, pair, year_id + 2012 AS year, country_code, population,
           sum(attributable_deaths)::DECIMAL(25, 2) AS attributable_deaths
    FROM fact_burden
    JOIN dim_region AS r USING (region_id)
    JOIN dim_country AS c ON c.country_id = r.country_id
    WHERE sex_id IN (1, 2) AND year_id BETWEEN 1 AND 11 AND attributable_deaths IS NOT NULL
      AND population > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (population), attributable_deaths * 1000000 / population AS per_million,
       row_number() OVER (league ORDER BY per_million DESC, region_id) AS position,
       sum(attributable_deaths) OVER league * 1000000 / sum(population) OVER league
           AS country_per_million
FROM sums
WINDOW league AS (PARTITION BY country_code, pair, year)
