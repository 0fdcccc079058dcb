-- uses: usa_estimates
SELECT location_id, pair, year, sum(value) AS attributable_deaths,
       sum(if(value BETWEEN lower AND upper, lower, value)) AS lower_deaths,
       sum(if(value BETWEEN lower AND upper, upper, value)) AS upper_deaths,
       count(*) FILTER ((value BETWEEN lower AND upper) IS NOT TRUE) AS unusable_rows
FROM usa_estimates
WHERE NOT is_total AND outcome = 'kept' AND sex_id < 3
  AND location_id IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
