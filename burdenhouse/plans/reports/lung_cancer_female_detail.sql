-- uses: dated_facts
SELECT fact_id, country_code, region_id, age_group_id,
       total_deaths AS total_lc, attributable_deaths AS attr_lc
FROM dated_facts
WHERE pair = 'smoking_lung_cancer' AND year = 2017 AND sex_id = 2
