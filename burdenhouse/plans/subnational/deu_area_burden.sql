-- uses: deu_readings, deu_pair_tables
WITH people AS (
    SELECT country, sex_code, year, sum(amount) AS persons
    FROM deu_readings WHERE source_table = 'population' GROUP BY ALL
),
rates AS (
    SELECT country, pair, sex_code, year, fraction, last(amount ORDER BY row_no) AS rate
    FROM deu_readings JOIN deu_pair_tables ON source_table = rate_table
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT country, pair, sex_code, year, rate, coalesce(persons, 0) AS population,
       if(population > 0, rate / 100000 * population, 0) AS total_deaths,
       total_deaths * fraction AS attributable_deaths
FROM rates LEFT JOIN people USING (country, sex_code, year)
