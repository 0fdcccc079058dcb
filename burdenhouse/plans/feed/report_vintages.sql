-- uses: checked_records
WITH versions AS (
    SELECT *, date_trunc('month', issued_at)::DATE AS issued_in, coalesce(total, 0) AS deaths
    FROM checked_records WHERE valid
),
standing AS (
    SELECT pair, country_code, year, month, last(deaths ORDER BY issued_at, record_id) AS now,
           last(deaths ORDER BY issued_at, record_id) FILTER (issued_in < month) AS before
    FROM (SELECT DISTINCT pair, country_code, year, issued_in AS month FROM versions)
    JOIN versions USING (pair, country_code, year)
    WHERE issued_in <= month
    GROUP BY pair, country_code, year, month, region_id, sex_id, age_group_id
)
SELECT pair, country_code, year, month, count(*) AS cells, sum(now)::DECIMAL(25, 2) AS total_deaths,
       coalesce(sum(now - before), 0)::DECIMAL(25, 2) AS revised_deaths
FROM standing
GROUP BY ALL
