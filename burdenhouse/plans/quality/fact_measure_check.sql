SELECT country_code, pair, count(*) AS facts,
       count(*) - count(total_deaths) AS null_totals,
       count(*) - count(attributable_deaths) AS null_attributable,
       count(*) FILTER (least(total_deaths, attributable_deaths) < 0) AS negative,
       count(*) FILTER (attributable_deaths > total_deaths) AS above_total,
       count(*) FILTER (attributable_deaths BETWEEN 0 AND total_deaths) AS sound
FROM fact_burden JOIN dim_country USING (country_id)
GROUP BY ALL
