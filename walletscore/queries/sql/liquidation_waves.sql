SELECT *,
       avg(liquidated_wallets) OVER (ORDER BY date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
           AS usual_wallets,
       (liquidated_wallets - usual_wallets) / sqrt(greatest(usual_wallets, 1)) AS sigmas
FROM (
    SELECT date, count(DISTINCT wallet) FILTER (action_category = 'liquidation') AS liquidated_wallets
    FROM {clean_transactions}
    GROUP BY date
)
QUALIFY sigmas >= 5
