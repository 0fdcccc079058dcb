-- uses: checked_records
SELECT issued_at::DATE AS issue_day, pair, count(*) AS records, sum(sent - 1)::BIGINT AS copies,
       count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400000000) AS late
FROM checked_records
JOIN (SELECT record_id, count(*) AS sent FROM burden_records GROUP BY ALL) USING (record_id)
GROUP BY ALL
