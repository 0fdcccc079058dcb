-- uses: usa_estimates
WITH causes AS (
    SELECT is_total, location_id, pair, cause_id, sex_code, age_group_code, year,
           sum(coalesce(value, 0)) AS deaths
    FROM usa_estimates WHERE outcome = 'kept' AND location_id IS NOT NULL GROUP BY ALL
)
SELECT location_id, pair, sex_code, age_group_code, year,
       coalesce(sum(t.deaths), 0) AS total_deaths, sum(a.deaths) AS attributable_deaths
FROM (FROM causes WHERE NOT is_total) AS a
LEFT JOIN (FROM causes WHERE is_total) AS t
    USING (location_id, pair, cause_id, sex_code, age_group_code, year)
GROUP BY ALL
