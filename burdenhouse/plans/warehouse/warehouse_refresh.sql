-- uses: warehouse_load
SELECT ['Switzerland', 'Germany', 'Sweden', 'United States'][country_id] AS country_name,
       year_id + 2012 AS year,
       round(sum(if(fact_table LIKE '%smoking%', total_deaths, 0)))::BIGINT AS total_lc,
       round(sum(if(fact_table LIKE '%smoking%', attributable_deaths, 0)))::BIGINT AS attr_lc,
       round(sum(if(fact_table LIKE '%bmi%', total_deaths, 0)))::BIGINT AS total_cvd,
       round(sum(if(fact_table LIKE '%bmi%', attributable_deaths, 0)))::BIGINT AS attr_cvd,
       round(sum(if(fact_table LIKE '%pollution%', total_deaths, 0)))::BIGINT AS total_resp,
       round(sum(if(fact_table LIKE '%pollution%', attributable_deaths, 0)))::BIGINT AS attr_resp,
       round(sum(if(fact_table LIKE '%alcohol%', total_deaths, 0)))::BIGINT AS total_cirr,
       round(sum(if(fact_table LIKE '%alcohol%', attributable_deaths, 0)))::BIGINT AS attr_cirr
FROM warehouse_load
GROUP BY ALL
