-- uses: swe_years
SELECT year_id, ['M', 'F'][gender_id] AS sex_code, faktor_id, year,
       sum(value_pct) AS value_sum, count(*) AS source_rows
FROM swe_faktor_data LEFT JOIN swe_years USING (year_id)
WHERE gender_id IN (1, 2) AND year_id IS NOT NULL AND faktor_id IS NOT NULL AND value_pct > 0
GROUP BY ALL
