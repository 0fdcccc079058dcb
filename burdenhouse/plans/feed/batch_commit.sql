-- uses: checked_records
WITH marked AS (
    SELECT *, valid OR reasons = ['measure'] AS resolved,
           row_number() OVER (
               PARTITION BY batch_id, pair, country_id, region_id, sex_id, age_group_id, year_id)
               AS in_cell
    FROM checked_records
)
SELECT batch_id, count(*) AS records, count(*) FILTER (NOT resolved) AS unresolved,
       count(*) FILTER (resolved AND NOT valid) AS overflows,
       count(*) FILTER (resolved AND in_cell = 2) AS repeated_cells,
       if(overflows + repeated_cells > 0, 'rolled_back', 'committed') AS status,
       if(status = 'committed', records - unresolved, 0) AS inserted
FROM marked
GROUP BY batch_id
