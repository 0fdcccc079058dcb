-- uses: checked_records
SELECT pair, count(*) AS records, count(*) FILTER (valid) AS valid_records,
       count(*) FILTER (NOT valid) AS failed_records,
       coalesce(list(record_id ORDER BY record_id) FILTER (NOT valid), [])[:3] AS first_failures,
       list_sort(list_distinct(list(year ORDER BY record_id)[:10])) AS sample_years
FROM checked_records
GROUP BY pair
