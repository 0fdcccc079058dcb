SELECT coalesce('fact_' || pair, 'TOTAL') AS table_name, count(fact_id) AS total_records
FROM (VALUES ('smoking_lung_cancer'), ('bmi_cardiovascular'), ('pollution_respiratory'),
             ('alcohol_cirrhosis')) AS pairs(pair)
LEFT JOIN fact_burden USING (pair)
GROUP BY ROLLUP (pair)
