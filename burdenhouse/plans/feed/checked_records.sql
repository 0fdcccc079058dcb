-- Each record once, with its ids, its stored measures and the reasons why it is not valid.
WITH resolved AS (
    SELECT DISTINCT r.* RENAME (year AS year_text), c.country_id,
           g.region_id IS NOT NULL AS region_known,
           list_position(['M', 'F', 'B'], sex_code) AS sex_id,
           list_position(['0-14', '15-49', '50-69', '70+', 'ALL'], age_group_code) AS age_group_id,
           CASE WHEN regexp_full_match(r.year, '[\s\v]*[+-]?\d{1,9}[\s\v]*')
                THEN try_cast(r.year AS INTEGER)
           END AS year,
           try_cast(total_deaths::VARCHAR AS DECIMAL(15, 2)) AS total,
           try_cast(attributable_deaths::VARCHAR AS DECIMAL(15, 2)) AS attributable
    FROM burden_records AS r
    LEFT JOIN dim_country AS c ON r.country_code = c.country_code
    LEFT JOIN dim_region AS g ON r.region_id = g.region_id
)
SELECT *, year - 2012 AS year_id,
       [reason FOR reason IN [
           CASE WHEN pair NOT IN ('smoking_lung_cancer', 'bmi_cardiovascular',
                                  'pollution_respiratory', 'alcohol_cirrhosis') THEN 'pair' END,
           CASE WHEN country_id IS NULL THEN 'country' END,
           CASE WHEN NOT region_known THEN 'region' END,
           CASE WHEN sex_id IS NULL THEN 'sex' END,
           CASE WHEN age_group_id IS NULL THEN 'age' END,
           CASE WHEN year IS NULL OR year NOT BETWEEN 2013 AND 2023 THEN 'year' END,
           CASE WHEN total_deaths IS NOT NULL AND total IS NULL
                  OR attributable_deaths IS NOT NULL AND attributable IS NULL THEN 'measure' END
       ] IF reason IS NOT NULL] AS reasons,
       len(reasons) = 0 AS valid
FROM resolved
