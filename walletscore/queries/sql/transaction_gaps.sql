SELECT wallet, row_number() OVER by_time AS position, ts,
       (epoch_us(ts) - lag(epoch_us(ts)) OVER by_time) / 3600e6 AS gap_hours
FROM {clean_transactions}
WINDOW by_time AS (PARTITION BY wallet ORDER BY ts)
