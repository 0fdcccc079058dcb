SELECT *
FROM (VALUES
    ('smoking_lung_cancer', 99, 426),
    ('bmi_cardiovascular', 108, 493),
    ('bmi_cardiovascular', 108, 498),
    ('pollution_respiratory', 85, 509),
    ('pollution_respiratory', 85, 322),
    ('alcohol_cirrhosis', 102, 521)
) AS t(pair, risk_id, cause_id)
