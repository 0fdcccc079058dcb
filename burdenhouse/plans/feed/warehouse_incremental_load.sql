-- The facts as they stand after each month, worked out afresh from all records received by then.
-- uses: checked_records, swe_pair_codes
WITH runs AS (
    SELECT DISTINCT strftime(received_at, '%Y-%m') AS month FROM burden_records UNION SELECT ''
),
holding AS (
    SELECT * FROM runs JOIN checked_records ON strftime(received_at, '%Y-%m') <= month
    WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY month, pair, country_id, region_id, sex_id, age_group_id, year_id
        ORDER BY issued_at DESC, record_id DESC) = 1
),
states AS (
    SELECT month, pair, [fact_id, country_id, region_id, sex_id, age_group_id, year_id] AS fact,
           if(record_id IS NULL, [f.total_deaths, f.attributable_deaths], [total, attributable])
               AS measures
    FROM (FROM fact_burden, runs) AS f
    FULL JOIN holding USING (month, pair, country_id, region_id, sex_id, age_group_id, year_id)
),
steps AS (
    SELECT *, lag(measures) OVER (PARTITION BY pair, fact ORDER BY month) AS earlier FROM states
)
SELECT if(month = '', 'initial', month) AS run, pair, count(fact) AS facts,
       count(fact) FILTER (earlier IS NULL) AS inserted,
       count(earlier) FILTER (earlier IS DISTINCT FROM measures) AS updated,
       coalesce(sum(measures[1]), 0) AS total_deaths,
       coalesce(sum(measures[2]), 0) AS attributable_deaths
FROM (SELECT month, pair FROM runs, swe_pair_codes) AS lines
LEFT JOIN steps USING (month, pair)
GROUP BY month, pair
