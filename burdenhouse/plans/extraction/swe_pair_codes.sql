SELECT *
FROM (VALUES
    ('smoking_lung_cancer', 12, 0.75, 0.70, 0.80),
    ('bmi_cardiovascular', 41, 0.15, 0.10, 0.20),
    ('pollution_respiratory', 52, 0.20, 0.15, 0.25),
    ('alcohol_cirrhosis', 57, 0.55, 0.50, 0.60)
) AS t(pair, disease_id, fraction, low, high)
