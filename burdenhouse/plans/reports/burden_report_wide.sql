-- uses: pair_sums
SELECT country_code, country_name, year, round(coalesce(COLUMNS('^(total|attr)_'), 0))::BIGINT
FROM pair_sums
WHERE totals > 0
