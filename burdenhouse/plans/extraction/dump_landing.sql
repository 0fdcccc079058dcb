-- uses: typed_dump_rows
SELECT country_code, table_name, count(*) AS parsed_rows, count(*) FILTER (short) AS short_rows,
       count(*) FILTER (NOT short AND bad) AS unreadable_rows,
       count(*) FILTER (NOT short AND NOT bad) AS landed_rows,
       CASE WHEN table_name <> 'rok' THEN coalesce(sum(measure) FILTER (NOT short AND NOT bad), 0)
       END AS measure_sum
FROM (
    SELECT *, (table_name <> 'rok' AND measure IS NULL)
              OR (table_name NOT IN ('disease_data', 'faktor_data') AND year IS NULL) AS bad
    FROM typed_dump_rows
)
GROUP BY country_code, table_name
