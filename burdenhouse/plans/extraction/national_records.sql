-- The records of all four countries, in their loading order.
-- uses: usa_extract, deu_extract, swe_extract, che_extract
SELECT *, 1 AS loading_order FROM usa_extract
UNION ALL SELECT *, 2 FROM deu_extract
UNION ALL SELECT * EXCLUDE (source_year_id), 3 FROM swe_extract
UNION ALL SELECT *, 4 FROM che_extract
