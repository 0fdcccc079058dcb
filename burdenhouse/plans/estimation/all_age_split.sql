WITH used AS (
    SELECT * FROM fact_burden
    WHERE sex_id IN (1, 2) AND year_id BETWEEN 1 AND 11 AND region_id IS NOT NULL
      AND total_deaths > 0
),
detailed AS (SELECT * FROM used WHERE age_group_id BETWEEN 1 AND 4),
patterns AS (
    SELECT pair, sex_id, year_id, ['0-14', '15-49', '50-69', '70+'][age_group_id] AS age_group_code,
           sum(total_deaths) / sum(sum(total_deaths)) OVER (PARTITION BY pair, sex_id, year_id)
               AS share
    FROM detailed
    GROUP BY pair, sex_id, year_id, age_group_id
)
SELECT fact_id, age_group_code, total_deaths * share AS total_deaths,
       attributable_deaths * share AS attributable_deaths
FROM used
ANTI JOIN detailed USING (pair, region_id, sex_id, year_id)
JOIN patterns USING (pair, sex_id, year_id)
WHERE age_group_id = 5
