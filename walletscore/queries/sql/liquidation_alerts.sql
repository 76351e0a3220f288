SELECT wallet, count(*) AS liquidations, min(ts) AS first_liquidation,
       list(ts ORDER BY ts)[2] AS second_liquidation, max(ts) AS last_liquidation
FROM (
    SELECT wallet, min(ts) AS ts FROM {clean_transactions} WHERE action_category = 'liquidation' GROUP BY wallet, tx_id
)
GROUP BY wallet
HAVING count(*) >= 2
