-- uses: usa_estimates
WITH sums AS (
    SELECT is_total, location_id, cause_id, risk_id, year, sex_id, age_id, sum(value) AS deaths
    FROM usa_estimates
    WHERE outcome IN ('kept', 'pair') AND sex_id < 3 AND value > 0
      AND location_id IS NOT NULL AND cause_id IS NOT NULL
    GROUP BY ALL
),
slices AS (
    SELECT location_id, cause_id, year, t.deaths AS total, list(a.risk_id) AS risk_ids,
           sum(least(coalesce(a.deaths, 0) / t.deaths, 1)) AS added,
           1 - product(1 - least(coalesce(a.deaths, 0) / t.deaths, 1)) AS joint
    FROM (FROM sums WHERE is_total) AS t
    LEFT JOIN (FROM sums WHERE risk_id IS NOT NULL) AS a
        USING (location_id, cause_id, year, sex_id, age_id)
    GROUP BY location_id, cause_id, year, sex_id, age_id, t.deaths
)
SELECT location_id, cause_id, year, len(list_distinct(flatten(list(risk_ids)))) AS risks,
       sum(total) AS total_deaths, sum(total * added) AS added_deaths,
       sum(total * joint) AS joint_deaths
FROM slices
GROUP BY location_id, cause_id, year
