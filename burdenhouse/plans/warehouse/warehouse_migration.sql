WITH country_faults AS (
    SELECT *, CASE WHEN country_code IS NULL THEN 'code_null'
                   WHEN country_name IS NULL THEN 'name_null'
                   WHEN length(country_code) > 3 THEN 'code_too_long'
                   WHEN length(country_name) > 100 THEN 'name_too_long' END AS fault
    FROM dim_country
),
countries AS (
    SELECT country_id, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY fault, country_code ORDER BY country_id) > 1 THEN 'code_repeated' END) reason
    FROM country_faults
),
region_faults AS (
    SELECT r.*, CASE WHEN region_code IS NULL THEN 'code_null'
                     WHEN region_name IS NULL THEN 'name_null'
                     WHEN length(region_code) > 20 THEN 'code_too_long'
                     WHEN length(region_name) > 100 THEN 'name_too_long'
                     WHEN c.country_id IS NULL THEN 'country' END AS fault
    FROM dim_region AS r
    LEFT JOIN countries AS c ON c.country_id = r.country_id AND c.reason IS NULL
),
regions AS (
    SELECT region_id, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY fault, region_code ORDER BY region_id) > 1 THEN 'code_repeated' END) AS reason
    FROM region_faults
),
fact_faults AS (
    SELECT f.*, CASE WHEN pair NOT IN ('smoking_lung_cancer', 'bmi_cardiovascular',
                                       'pollution_respiratory', 'alcohol_cirrhosis') THEN 'pair'
                     WHEN c.country_id IS NULL THEN 'country'
                     WHEN r.region_id IS NULL THEN 'region'
                     WHEN (sex_id BETWEEN 1 AND 3) IS NOT TRUE THEN 'sex'
                     WHEN (age_group_id BETWEEN 1 AND 5) IS NOT TRUE THEN 'age'
                     WHEN (year_id BETWEEN 1 AND 11) IS NOT TRUE THEN 'year' END AS fault
    FROM fact_burden AS f
    LEFT JOIN countries AS c ON c.country_id = f.country_id AND c.reason IS NULL
    LEFT JOIN regions AS r ON r.region_id = f.region_id AND r.reason IS NULL
)
SELECT 'dim_country' AS source_table, country_id AS row_id, reason FROM countries
UNION ALL SELECT 'dim_region', region_id, reason FROM regions
UNION ALL SELECT 'fact_burden', fact_id, coalesce(fault, CASE WHEN row_number() OVER (
    PARTITION BY fault, pair, country_id, region_id, sex_id, age_group_id, year_id
    ORDER BY fact_id) > 1 THEN 'cell_repeated' END)
FROM fact_faults
