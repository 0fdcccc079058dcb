-- uses: usa_extract, deu_extract, swe_extract
SELECT * FROM usa_extract
UNION ALL
SELECT * FROM deu_extract
UNION ALL
SELECT pair, country_code, sex_code, age_group_code, year,
       sum(total_deaths), sum(attributable_deaths)
FROM swe_extract
GROUP BY ALL
