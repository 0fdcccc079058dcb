-- The export lines that count for a pair, with conformed codes.
-- uses: csv_landing
SELECT export_kind, location_name, pair, sex_name[1] AS sex_code, age_name, cause_name, year,
       file_id, coalesce(val, 0) AS deaths,
       CASE WHEN age_name IN ('<5 years', '5-14 years') THEN '0-14'
            WHEN regexp_full_match(
                age_name, '(15-49|15-19|20-24|25-29|30-34|35-39|40-44|45-49) years') THEN '15-49'
            WHEN age_name = '50-69 years' THEN '50-69'
            WHEN regexp_full_match(age_name, '(70\+|70-74|75-79|80\+) years') THEN '70+'
            WHEN age_name ILIKE '%all ages%' THEN 'ALL'
       END AS age_group_code
FROM csv_landing
JOIN csv_files USING (file_id)
JOIN (VALUES
    ('smoking_lung_cancer', 'Smoking', 'Tracheal, bronchus, and lung cancer'),
    ('bmi_cardiovascular', 'High body-mass index', 'Cardiovascular diseases'),
    ('bmi_cardiovascular', 'High body-mass index', 'Ischemic heart disease'),
    ('pollution_respiratory', 'Particulate matter pollution', 'Chronic respiratory diseases'),
    ('pollution_respiratory', 'Particulate matter pollution',
     'Chronic obstructive pulmonary disease'),
    ('alcohol_cirrhosis', 'High alcohol use', 'Cirrhosis and other chronic liver diseases')
) AS pairs(pair, risk_name, cause_name) USING (cause_name)
WHERE measure_name = 'Deaths' AND metric_name = 'Number' AND year BETWEEN 2013 AND 2023
  AND sex_name IN ('Male', 'Female') AND age_group_code IS NOT NULL
  AND (export_kind = 'total' OR export_kind = 'attributable' AND rei_name = risk_name)
