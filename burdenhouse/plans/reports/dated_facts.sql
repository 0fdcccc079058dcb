-- The facts of a known country and year.
SELECT *, year_id + 2012 AS year
FROM fact_burden JOIN dim_country USING (country_id)
WHERE year_id BETWEEN 1 AND 11
