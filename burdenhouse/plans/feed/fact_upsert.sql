-- uses: current_cells
SELECT coalesce(
           fact_id,
           (SELECT coalesce(max(fact_id), 0) FROM fact_burden)
           + row_number() OVER (PARTITION BY fact_id IS NULL ORDER BY record_id)) AS fact_id,
       pair, country_id, region_id, sex_id, age_group_id, year_id,
       if(record_id IS NULL, f.total_deaths, total) AS total_deaths,
       if(record_id IS NULL, f.attributable_deaths, attributable) AS attributable_deaths,
       CASE WHEN f.fact_id IS NULL THEN 'inserted'
            WHEN record_id IS NOT NULL AND (f.total_deaths IS DISTINCT FROM total
                 OR f.attributable_deaths IS DISTINCT FROM attributable) THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM fact_burden AS f
FULL JOIN current_cells USING (pair, country_id, region_id, sex_id, age_group_id, year_id)
