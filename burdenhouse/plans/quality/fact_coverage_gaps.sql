WITH expected AS (
    SELECT *, unnest(range(2013, 2024))::INTEGER AS year
    FROM (
        SELECT region_id, unnest(['smoking_lung_cancer', 'bmi_cardiovascular',
                                  'pollution_respiratory', 'alcohol_cirrhosis']) AS pair
        FROM dim_region
    )
),
missing AS (
    SELECT * FROM expected
    EXCEPT
    SELECT region_id, pair, year_id + 2012 FROM fact_burden
    WHERE year_id BETWEEN 1 AND 11 AND total_deaths IS NOT NULL
)
SELECT region_id, pair, min(year) AS from_year, max(year) AS to_year,
       count(*)::INTEGER AS missing_years
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY region_id, pair ORDER BY year) AS run
    FROM missing
)
GROUP BY region_id, pair, run
