-- uses: dated_facts
SELECT country_name, year, round(sum(total_deaths))::BIGINT AS lc_deaths
FROM dated_facts
WHERE pair = 'smoking_lung_cancer'
GROUP BY ALL
