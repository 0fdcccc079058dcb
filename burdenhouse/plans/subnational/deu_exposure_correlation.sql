-- uses: deu_readings, deu_pair_tables
WITH exposures AS (
    SELECT pair, country, sex_code, year, avg(value) AS exposure
    FROM deu_readings JOIN deu_pair_tables ON source_table = exposure_table
    WHERE value >= 0 GROUP BY ALL
),
rates AS (
    SELECT pair, country, sex_code, year, last(value ORDER BY row_no) AS rate
    FROM deu_readings JOIN deu_pair_tables ON source_table = rate_table
    WHERE value >= 0 GROUP BY ALL
)
SELECT pair, sex_code, count(*) AS points, avg(exposure) AS mean_exposure, avg(rate) AS mean_rate,
       CASE WHEN points >= 3 AND count(DISTINCT exposure) > 1 AND count(DISTINCT rate) > 1
            THEN corr(exposure, rate) END AS correlation
FROM exposures JOIN rates USING (pair, country, sex_code, year)
GROUP BY pair, sex_code
