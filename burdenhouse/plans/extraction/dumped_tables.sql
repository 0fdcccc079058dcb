-- The source tables, with the fewest usable fields and the positions of year and measure.
SELECT *
FROM (VALUES
    ('USA', 'fact_disease', 8, 7, 8),
    ('USA', 'fact_disease_risk', 9, 8, 9),
    ('DEU', 'population', 5, 4, 5),
    ('DEU', 'lm_tobaco', 5, 4, 5),
    ('DEU', 'lm_alcohol_use_disorders', 5, 4, 5),
    ('DEU', 'em_air_polution', 5, 4, 5),
    ('DEU', 'dm_lung_cancer_sdr', 4, 3, 4),
    ('DEU', 'dm_ischaemic_heart_sdr', 4, 3, 4),
    ('DEU', 'dm_chronic_lover_respiratory_sdr', 4, 3, 4),
    ('DEU', 'dm_liver_disiasee_sdr', 4, 3, 4),
    ('SWE', 'disease_data', 7, NULL, 7),
    ('SWE', 'faktor_data', 7, NULL, 7),
    ('SWE', 'rok', 2, 2, NULL)
) AS t(country_code, table_name, fewest, year_at, measure_at)
