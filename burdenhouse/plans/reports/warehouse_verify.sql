-- uses: pair_sums
SELECT country_name, year,
       round(sum(ifnull(total_lc, 0)))::BIGINT AS smoking_lc,
       round(sum(ifnull(total_cvd, 0)))::BIGINT AS bmi_cvd,
       round(sum(ifnull(total_resp, 0)))::BIGINT AS pollution_resp,
       round(sum(ifnull(total_cirr, 0)))::BIGINT AS alcohol_cirr
FROM pair_sums
WHERE country_code IN ('CHE', 'DEU', 'SWE', 'USA')
GROUP BY ALL
