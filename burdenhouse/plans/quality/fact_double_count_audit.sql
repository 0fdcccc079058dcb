-- uses: dated_facts
WITH used AS (
    SELECT *, coalesce(total_deaths, 0) AS deaths,
           sex_id = 3 AND bool_or(sex_id = 1) OVER same_age AND bool_or(sex_id = 2) OVER same_age
               AS by_sex,
           age_group_id = 5 AND bool_or(age_group_id < 5) OVER same_sex AS by_age
    FROM dated_facts
    WHERE sex_id BETWEEN 1 AND 3 AND age_group_id BETWEEN 1 AND 5 AND region_id IS NOT NULL
    WINDOW same_age AS (PARTITION BY pair, country_id, region_id, year, age_group_id),
           same_sex AS (PARTITION BY pair, country_id, region_id, year, sex_id)
)
SELECT pair, country_code, year, sum(deaths)::DECIMAL(25, 2) AS reported_deaths,
       sum(if(by_sex, deaths, 0))::DECIMAL(25, 2) AS sex_overlap_deaths,
       sum(if(by_age AND NOT by_sex, deaths, 0))::DECIMAL(25, 2) AS age_overlap_deaths,
       sum(if(by_age OR by_sex, 0, deaths))::DECIMAL(25, 2) AS net_deaths
FROM used
GROUP BY ALL
