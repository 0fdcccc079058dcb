-- uses: typed_dump_rows, deu_pair_tables
WITH kept AS (
    SELECT *, if(fields[2] ILIKE '%female%', 'F', 'M') AS sex_code
    FROM typed_dump_rows
    WHERE country_code = 'DEU' AND NOT short AND measure IS NOT NULL
      AND year BETWEEN 2013 AND 2023 AND fields[2] ILIKE '%male%'
),
people AS (
    SELECT sex_code, year, sum(measure) AS population
    FROM kept WHERE table_name = 'population' GROUP BY ALL
),
rates AS (
    SELECT pair, fraction, sex_code, year, last(measure ORDER BY file_id, row_no) AS rate
    FROM kept JOIN deu_pair_tables ON table_name = rate_table GROUP BY ALL
)
SELECT pair, 'DEU' AS country_code, sex_code, 'ALL' AS age_group_code, year,
       CASE WHEN population > 0 THEN rate / 100000 * population ELSE 0 END AS total_deaths,
       total_deaths * fraction AS attributable_deaths
FROM rates LEFT JOIN people USING (sex_code, year)
