-- uses: csv_landing
SELECT pair, 'CHE' AS country_code, ['M', 'F', 'B'][sex_id] AS sex_code,
       CASE WHEN age_id BETWEEN 2 AND 4 THEN '0-14' WHEN age_id BETWEEN 8 AND 17 THEN '15-49'
            WHEN age_id BETWEEN 18 AND 21 THEN '50-69' WHEN age_id BETWEEN 22 AND 25 THEN '70+'
       END AS age_group_code,
       year, sum(coalesce(val, 0)) AS total_deaths, sum(coalesce(val, 0)) AS attributable_deaths
FROM csv_landing
JOIN csv_files USING (file_id)
JOIN (VALUES
    ('smoking_lung_cancer', 99, 426),
    ('bmi_cardiovascular', 108, 493),
    ('pollution_respiratory', 380, 509),
    ('alcohol_cirrhosis', 102, 521)
) AS pairs(pair, risk_id, cause_id) USING (risk_id, cause_id)
WHERE starts_with(path, 'exports/estimates-') AND ends_with(path, '.csv')
  AND location_name ILIKE '%swiss%' AND measure_name = 'Deaths' AND year BETWEEN 2014 AND 2018
  AND sex_id IN (1, 2, 3) AND age_group_code IS NOT NULL
GROUP BY ALL
