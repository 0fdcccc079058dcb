SELECT country,
       CASE WHEN sex ILIKE '%female%' THEN 'F' WHEN sex ILIKE '%male%' THEN 'M' ELSE 'B' END
           AS sex_code,
       CASE WHEN age < 15 THEN '0-14' WHEN age < 50 THEN '15-49' WHEN age < 70 THEN '50-69'
            WHEN age >= 70 THEN '70+' ELSE 'unmapped' END AS age_group_code,
       year, sum(coalesce(value, 0)) AS population, count(*) AS source_rows
FROM (
    SELECT *, try_cast(regexp_extract(age_group, '^[\s\v]*(\d+)-\d', 1) AS DOUBLE) AS age
    FROM deu_indicators
)
WHERE source_table = 'population' AND country IS NOT NULL AND year BETWEEN 2013 AND 2023
GROUP BY ALL
