-- uses: region_yearly_deaths
SELECT region_id, pair, count(*)::INTEGER AS years,
       exp(regr_slope(ln(deaths), year)) AS yearly_factor,
       exp(avg(ln(deaths)) + regr_slope(ln(deaths), year) * (2024 - avg(year))) AS forecast_2024
FROM region_yearly_deaths
WHERE deaths > 0
GROUP BY ALL
HAVING years >= 5
