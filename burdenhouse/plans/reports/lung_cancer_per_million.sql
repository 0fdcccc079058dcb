-- uses: dated_facts
SELECT *, (row_number() OVER (ORDER BY deaths_per_million DESC NULLS FIRST, country_code))::INTEGER
           AS position
FROM (
    SELECT country_code, country_name, round(sum(total_deaths))::BIGINT AS lc_deaths,
           round(sum(total_deaths) * 1000000 / any_value(people))::BIGINT AS deaths_per_million
    FROM dated_facts
    JOIN (VALUES ('USA', 326000000), ('DEU', 83000000), ('SWE', 10500000), ('CHE', 8500000))
        AS populations(country_code, people) USING (country_code)
    WHERE pair = 'smoking_lung_cancer' AND year = 2017
    GROUP BY ALL
)
