-- uses: current_cells
SELECT pair, country_code, year, count(*) AS cells, sum(total)::DECIMAL(25, 2) AS total_deaths,
       sum(attributable)::DECIMAL(25, 2) AS attributable_deaths, max(issued_at) AS last_issued_at
FROM current_cells
GROUP BY ALL
