-- The DEU rows for men or women in the warehouse's years.
SELECT *, if(sex ILIKE '%female%', 'F', 'M') AS sex_code, coalesce(value, 0) AS amount
FROM deu_indicators
WHERE year BETWEEN 2013 AND 2023 AND sex ILIKE '%male%'
