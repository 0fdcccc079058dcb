-- uses: usa_estimates
SELECT if(is_total, 'usa_fact_disease', 'usa_fact_disease_risk') AS table_name, outcome,
       count(*) AS row_count, sum(coalesce(value, 0)) AS value_sum
FROM usa_estimates
GROUP BY ALL
