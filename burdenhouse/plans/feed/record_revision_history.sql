-- uses: checked_records
SELECT record_id, (row_number() OVER cell)::INTEGER AS version,
       lag(record_id) OVER cell AS previous_record_id,
       issued_at AS valid_from, lead(issued_at) OVER cell AS valid_to,
       total - lag(total) OVER cell AS total_change
FROM checked_records
WHERE valid
WINDOW cell AS (
    PARTITION BY pair, country_id, region_id, sex_id, age_group_id, year_id
    ORDER BY issued_at, record_id)
