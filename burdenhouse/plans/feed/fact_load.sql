-- uses: current_cells
SELECT pair, row_number() OVER (PARTITION BY pair ORDER BY record_id) AS fact_id, record_id,
       country_id, region_id, sex_id, age_group_id, year_id,
       total AS total_deaths, attributable AS attributable_deaths
FROM current_cells
