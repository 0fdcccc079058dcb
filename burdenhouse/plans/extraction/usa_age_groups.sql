SELECT unnest(ids)::INTEGER AS age_id, age_group_code
FROM (VALUES ([1, 23], '0-14'), (range(8, 15), '15-49'), ([25], '50-69'), ([19, 20, 21], '70+'))
    AS t(ids, age_group_code)
