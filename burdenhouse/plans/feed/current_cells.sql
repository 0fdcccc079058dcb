-- The current record of each cell.
-- uses: checked_records
SELECT * FROM checked_records
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY pair, country_id, region_id, sex_id, age_group_id, year_id
    ORDER BY issued_at DESC, record_id DESC) = 1
