-- Both USA tables with conformed codes, and the first test that each row fails.
-- uses: usa_pair_codes, usa_age_groups
SELECT e.*, pair, age_group_code, ['M', 'F', 'B'][sex_id] AS sex_code,
       CASE WHEN measure_id IS DISTINCT FROM 1 THEN 'measure'
            WHEN metric_id IS DISTINCT FROM 1 THEN 'metric'
            WHEN (year BETWEEN 2014 AND 2023) IS NOT TRUE THEN 'year'
            WHEN (sex_id IN (1, 2, 3)) IS NOT TRUE THEN 'sex'
            WHEN age_group_code IS NULL THEN 'age'
            WHEN pair IS NULL THEN 'pair'
            ELSE 'kept'
       END AS outcome
FROM (
    SELECT *, true AS is_total FROM usa_fact_disease
    UNION ALL BY NAME
    SELECT *, false AS is_total FROM usa_fact_disease_risk
) AS e
LEFT JOIN usa_age_groups USING (age_id)
LEFT JOIN usa_pair_codes AS p ON p.cause_id = e.cause_id AND (is_total OR p.risk_id = e.risk_id)
