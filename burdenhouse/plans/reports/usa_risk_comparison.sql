-- uses: pair_sums
SELECT year::INTEGER AS year,
       total_lc::DECIMAL(25, 2) AS smoking_lc, total_cvd::DECIMAL(25, 2) AS bmi_cvd,
       total_resp::DECIMAL(25, 2) AS pollution_resp, total_cirr::DECIMAL(25, 2) AS alcohol_cirr
FROM range(2014, 2024) AS years(year)
LEFT JOIN (FROM pair_sums WHERE country_code = 'USA') USING (year)
