-- uses: usa_estimates
SELECT location_id, year,
       (row_number() OVER (
           PARTITION BY location_id, year
           ORDER BY round(sum(coalesce(value, 0)), 6) DESC, risk_id))::INTEGER AS position,
       risk_id, sum(coalesce(value, 0)) AS attributable_deaths, count(DISTINCT cause_id) AS causes
FROM usa_estimates
WHERE outcome IN ('kept', 'pair') AND sex_id < 3
  AND location_id IS NOT NULL AND risk_id IS NOT NULL AND cause_id IS NOT NULL
GROUP BY location_id, year, risk_id
QUALIFY position <= 3
