WITH clean AS {clean_transactions},
history AS (SELECT * FROM clean WHERE year(ts) < 2024),
outcomes AS (
    SELECT tier, credit_score,
           wallet IN (SELECT wallet FROM clean WHERE action_category = 'liquidation' AND year(ts) = 2024) AS liquidated
    FROM {scores_of_history}
)
SELECT tier, count(*) AS wallets, count(*) FILTER (liquidated) AS liquidated_wallets,
       liquidated_wallets / wallets AS liquidated_share,
       (SELECT avg((1 + sign(good.credit_score - bad.credit_score)) / 2)
        FROM outcomes AS bad JOIN outcomes AS good ON bad.liquidated AND NOT good.liquidated) AS auc
FROM outcomes
GROUP BY tier
