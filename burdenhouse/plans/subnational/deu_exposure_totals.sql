-- uses: deu_readings, deu_pair_tables
SELECT source_table, sex_code, year, sum(amount) AS exposure_sum, count(*) AS source_rows
FROM deu_readings JOIN deu_pair_tables ON source_table = exposure_table
GROUP BY ALL
