-- uses: swe_years, swe_pair_codes
SELECT region_id, pair, ['M', 'F'][gender_id] AS sex_code, year, sum(death_cases) AS total_deaths,
       sum(death_cases * fraction) AS attributable_deaths,
       sum(death_cases * low) AS attributable_low, sum(death_cases * high) AS attributable_high
FROM swe_disease_data JOIN swe_years USING (year_id) JOIN swe_pair_codes USING (disease_id)
WHERE region_id IS NOT NULL AND gender_id IN (1, 2) AND death_cases > 0
  AND year BETWEEN 2013 AND 2023
GROUP BY ALL
