SELECT *, (row_number() OVER (
           PARTITION BY country_name ORDER BY total_lc_deaths DESC NULLS FIRST, sex_name))::INTEGER
           AS position
FROM (
    SELECT country_name, if(sex_id = 1, 'Male', 'Female') AS sex_name,
           sum(total_deaths)::DECIMAL(25, 2) AS total_lc_deaths,
           sum(attributable_deaths)::DECIMAL(25, 2) AS attributable_lc_deaths
    FROM fact_burden JOIN dim_country USING (country_id)
    WHERE pair = 'smoking_lung_cancer' AND sex_id IN (1, 2)
    GROUP BY ALL
)
