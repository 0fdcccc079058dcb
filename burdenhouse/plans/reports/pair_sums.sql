-- Unrounded sums of the four pairs per country and year.
-- uses: dated_facts
SELECT country_code, country_name, year, count(total_deaths) AS totals,
       sum(total_deaths) FILTER (pair = 'smoking_lung_cancer') AS total_lc,
       sum(attributable_deaths) FILTER (pair = 'smoking_lung_cancer') AS attr_lc,
       sum(total_deaths) FILTER (pair = 'bmi_cardiovascular') AS total_cvd,
       sum(attributable_deaths) FILTER (pair = 'bmi_cardiovascular') AS attr_cvd,
       sum(total_deaths) FILTER (pair = 'pollution_respiratory') AS total_resp,
       sum(attributable_deaths) FILTER (pair = 'pollution_respiratory') AS attr_resp,
       sum(total_deaths) FILTER (pair = 'alcohol_cirrhosis') AS total_cirr,
       sum(attributable_deaths) FILTER (pair = 'alcohol_cirrhosis') AS attr_cirr
FROM dated_facts
WHERE pair IN ('smoking_lung_cancer', 'bmi_cardiovascular', 'pollution_respiratory',
               'alcohol_cirrhosis')
GROUP BY ALL
