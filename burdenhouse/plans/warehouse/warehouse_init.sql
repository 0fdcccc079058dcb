SELECT 'dim_country' AS dimension, country_id AS member_id, country_code AS code,
       country_name AS name, NULL::INTEGER AS age_from, NULL::INTEGER AS age_to
FROM dim_country
UNION ALL
SELECT 'dim_year', year - 2012, year::VARCHAR, NULL, NULL, NULL FROM range(2013, 2024) AS t(year)
UNION ALL
VALUES ('dim_sex', 1, 'M', 'Male', NULL, NULL),
       ('dim_sex', 2, 'F', 'Female', NULL, NULL),
       ('dim_sex', 3, 'B', 'Both', NULL, NULL),
       ('dim_age_group', 1, '0-14', '0-14 years', 0, 14),
       ('dim_age_group', 2, '15-49', '15-49 years', 15, 49),
       ('dim_age_group', 3, '50-69', '50-69 years', 50, 69),
       ('dim_age_group', 4, '70+', '70+ years', 70, NULL),
       ('dim_age_group', 5, 'ALL', 'All ages', 0, NULL)
