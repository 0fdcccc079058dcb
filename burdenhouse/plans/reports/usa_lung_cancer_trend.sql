-- uses: dated_facts
SELECT year, round(sum(total_deaths))::BIGINT AS lc_deaths
FROM dated_facts
WHERE pair = 'smoking_lung_cancer' AND country_code = 'USA'
GROUP BY ALL
