-- uses: deu_readings, deu_pair_tables
SELECT pair, country, sex_code, year, count(*) AS source_rows,
       first(amount ORDER BY row_no) AS first_rate, max(row_no) AS winning_row_no,
       last(amount ORDER BY row_no) AS winning_rate,
       min(amount) AS min_rate, max(amount) AS max_rate
FROM deu_readings JOIN deu_pair_tables ON source_table = rate_table
WHERE country IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT amount) > 1
