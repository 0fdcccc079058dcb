-- uses: usa_estimates
WITH slices AS (
    SELECT is_total, location_id, cause_id, risk_id, year, sex_id, age_id,
           sum(coalesce(value, 0)) AS deaths
    FROM usa_estimates WHERE outcome IN ('kept', 'pair') AND sex_id < 3 GROUP BY ALL
)
SELECT location_id, cause_id, a.risk_id, year, count(*) AS slices,
       sum(t.deaths) AS total_deaths, sum(a.deaths) AS attributable_deaths,
       CASE WHEN total_deaths > 0 THEN attributable_deaths / total_deaths END AS fraction
FROM slices AS a
JOIN slices AS t USING (location_id, cause_id, year, sex_id, age_id)
WHERE a.risk_id IS NOT NULL AND t.is_total
GROUP BY location_id, cause_id, a.risk_id, year
