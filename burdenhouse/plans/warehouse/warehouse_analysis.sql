-- uses: warehouse_load
WITH sums AS (
    SELECT fact_table[6:] AS pair, ['CHE', 'DEU', 'SWE', 'USA'][country_id] AS country_code,
           year_id + 2012 AS year, [8500000, 83000000, 10500000, 326000000][country_id] AS people,
           sum(total_deaths) AS total, sum(attributable_deaths) AS attributable,
           sum(total_deaths) FILTER (sex_id = 1) AS male_deaths,
           sum(total_deaths) FILTER (sex_id = 2) AS female_deaths
    FROM warehouse_load
    GROUP BY ALL
)
SELECT pair, country_code, year, total AS total_deaths, attributable AS attributable_deaths,
       male_deaths, female_deaths,
       round((100 * attributable / nullif(total, 0))::DECIMAL(38, 12), 1)::DECIMAL(25, 1)
           AS attributable_percentage,
       round(total * 1000000 / people)::BIGINT AS deaths_per_million,
       (row_number() OVER (PARTITION BY pair, year ORDER BY deaths_per_million DESC, country_code)
       )::INTEGER AS position
FROM sums
