WITH RECURSIVE areas(region_id, member_id) AS (
    SELECT region_id, region_id FROM dim_region
    UNION
    SELECT areas.region_id, below.region_id
    FROM areas JOIN dim_region AS below ON below.parent_region_id = areas.member_id
),
deaths AS (
    SELECT region_id AS member_id, sum(attributable_deaths) AS deaths
    FROM fact_burden WHERE year_id = 2017 - 2012 AND sex_id IN (1, 2) GROUP BY ALL
)
SELECT areas.region_id, count(*) AS regions, coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(deaths), 0)::DECIMAL(25, 2) AS attributable_deaths
FROM areas
JOIN dim_region AS member ON member.region_id = member_id
LEFT JOIN deaths USING (member_id)
GROUP BY ALL
