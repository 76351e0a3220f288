SELECT received_at::DATE AS arrival_date, count(*) AS received_rows, count(*) - count(user_wallet) AS dropped_rows,
       count(user_wallet) FILTER (read_amount IS NULL) AS defaulted_amounts,
       count(user_wallet) FILTER (read_time IS NULL) AS defaulted_times,
       count(user_wallet) FILTER (received_at > read_time + INTERVAL 24 HOUR) AS late_rows
FROM {parsed_feed}
GROUP BY arrival_date
