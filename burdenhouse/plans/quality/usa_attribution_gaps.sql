-- uses: usa_estimates
SELECT location_id, cause_id, sex_code, age_group_code, year, pair,
       if(any_value(is_total), 'attributable', 'total') AS missing_side,
       sum(coalesce(value, 0)) AS deaths
FROM usa_estimates
WHERE outcome = 'kept' AND location_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT is_total) = 1
