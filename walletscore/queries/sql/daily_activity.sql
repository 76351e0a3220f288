SELECT date, action_category, count(*) FILTER (NOT late) AS transactions,
       count(DISTINCT wallet) FILTER (NOT late) AS wallets,
       coalesce(nullif(sum(amount) FILTER (NOT late), 'NaN'), 0) AS volume, count(*) FILTER (late) AS late_rows
FROM (SELECT *, received_at > ts + INTERVAL 168 HOUR AS late FROM {clean_transactions})
GROUP BY date, action_category
