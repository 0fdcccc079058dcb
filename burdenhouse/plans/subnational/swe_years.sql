-- The year that each registry year id stands for.
SELECT year_id, count(*) AS lookup_rows, last(year ORDER BY row_no) AS year
FROM swe_rok
GROUP BY year_id
