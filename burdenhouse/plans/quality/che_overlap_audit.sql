-- uses: che_estimates
WITH totals AS (
    SELECT *, (location_name, sex_code, year) AS scope
    FROM che_estimates WHERE export_kind = 'total' AND location_name IS NOT NULL
),
marked AS (
    SELECT *,
           EXISTS (
               FROM totals AS other
               WHERE other.scope = own.scope AND other.age_name = own.age_name
                 AND other.cause_name = CASE own.cause_name
                     WHEN 'Ischemic heart disease' THEN 'Cardiovascular diseases'
                     WHEN 'Chronic obstructive pulmonary disease'
                         THEN 'Chronic respiratory diseases'
                 END
           ) AS by_cause,
           EXISTS (
               FROM totals AS other
               WHERE other.scope = own.scope AND other.cause_name = own.cause_name
                 AND (other.age_group_code = 'ALL' AND own.age_group_code <> 'ALL'
                      OR other.age_name IN ('15-49 years', '70+ years')
                      AND other.age_group_code = own.age_group_code
                      AND other.age_name <> own.age_name)
           ) AS by_age
    FROM totals AS own
)
SELECT location_name, pair, year, sum(deaths) AS counted_deaths,
       sum(if(by_cause, deaths, 0)) AS cause_overlap_deaths,
       sum(if(by_age AND NOT by_cause, deaths, 0)) AS age_overlap_deaths,
       sum(if(by_age OR by_cause, 0, deaths)) AS net_deaths
FROM marked
GROUP BY ALL
