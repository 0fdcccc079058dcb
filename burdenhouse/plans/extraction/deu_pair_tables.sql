SELECT *
FROM (VALUES
    ('smoking_lung_cancer', 'dm_lung_cancer_sdr', 'lm_tobaco', 0.80),
    ('bmi_cardiovascular', 'dm_ischaemic_heart_sdr', NULL, 0.15),
    ('pollution_respiratory', 'dm_chronic_lover_respiratory_sdr', 'em_air_polution', 0.20),
    ('alcohol_cirrhosis', 'dm_liver_disiasee_sdr', 'lm_alcohol_use_disorders', 0.48)
) AS t(pair, rate_table, exposure_table, fraction)
