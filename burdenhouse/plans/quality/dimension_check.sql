WITH members(dimension, member_id, code, name, longest) AS (
    SELECT 'dim_country', country_id, country_code, country_name, 3 FROM dim_country
    UNION ALL
    SELECT 'dim_region', region_id, region_code, region_name, 20 FROM dim_region
),
checked AS (
    SELECT dimension, member_id, unnest([
        CASE WHEN code IS NULL THEN 'code_null' END,
        CASE WHEN name IS NULL THEN 'name_null' END,
        CASE WHEN count(code) OVER (PARTITION BY dimension, code) > 1 THEN 'code_repeated' END,
        CASE WHEN length(code) > longest THEN 'code_too_long' END,
        CASE WHEN length(name) > 100 THEN 'name_too_long' END]) AS rule
    FROM members
)
SELECT * FROM checked WHERE rule IS NOT NULL
