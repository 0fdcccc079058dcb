-- uses: dated_facts
SELECT pair, coalesce(f.country_code, '*') AS country_code,
       coalesce(['M', 'F'][sex_id], '*') AS sex_code,
       coalesce(['0-14', '15-49', '50-69', '70+', 'ALL'][age_group_id], '*') AS age_group_code,
       coalesce(f.year::VARCHAR, '*') AS year, count(*) AS facts,
       sum(f.total_deaths)::DECIMAL(25, 2) AS total_deaths,
       sum(f.attributable_deaths)::DECIMAL(25, 2) AS attributable_deaths,
       sum(f.attributable_deaths) / nullif(sum(f.total_deaths), 0) AS share
FROM dated_facts AS f
WHERE sex_id IN (1, 2) AND age_group_id BETWEEN 1 AND 5
GROUP BY pair, CUBE (f.country_code, sex_id, age_group_id, f.year)
