-- uses: dated_facts
SELECT country_code, pair, low::BIGINT AS low, high::BIGINT AS high, deaths AS attributable_deaths,
       CASE WHEN deaths IS NULL THEN 'missing' WHEN deaths < low THEN 'below'
            WHEN deaths > high THEN 'above' ELSE 'within' END AS verdict
FROM (VALUES
    ('USA', 'smoking_lung_cancer', 100000, 110000),
    ('USA', 'alcohol_cirrhosis', 23000, 26000),
    ('DEU', 'smoking_lung_cancer', 25000, 30000)
) AS ranges(country_code, pair, low, high)
LEFT JOIN (
    SELECT country_code, pair, sum(attributable_deaths)::DECIMAL(25, 2) AS deaths
    FROM dated_facts WHERE year = 2017 GROUP BY ALL
) USING (country_code, pair)
