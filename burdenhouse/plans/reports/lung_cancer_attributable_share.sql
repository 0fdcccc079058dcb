-- uses: dated_facts
SELECT country_name, year, sum(total_deaths)::DECIMAL(25, 2) AS total_lc_deaths,
       sum(attributable_deaths)::DECIMAL(25, 2) AS attributable_lc_deaths,
       (round(1000 * attributable_lc_deaths / nullif(total_lc_deaths, 0))::DECIMAL(25, 0) * 0.1)
           ::DECIMAL(25, 1) AS attributable_percentage
FROM dated_facts
WHERE pair = 'smoking_lung_cancer' AND year = 2017
GROUP BY country_name, year
