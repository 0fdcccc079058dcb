-- uses: swe_years
SELECT year_id, source_rows, coalesce(y.lookup_rows, 0) AS lookup_rows, year,
       CASE WHEN y.lookup_rows IS NULL THEN 'unlisted'
            WHEN year IS NULL THEN 'no_year'
            WHEN year NOT BETWEEN 2013 AND 2023 THEN 'out_of_range'
            WHEN count(*) OVER (PARTITION BY year) > 1 THEN 'shared_year'
            ELSE 'ok'
       END AS status
FROM (
    SELECT year_id, count(*) AS source_rows
    FROM swe_disease_data WHERE year_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN swe_years AS y USING (year_id)
