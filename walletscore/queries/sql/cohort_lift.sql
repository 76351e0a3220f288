SELECT cohort, count(*) FILTER (inside) AS wallets_in, count(*) FILTER (NOT inside) AS wallets_out,
       avg(credit_score) FILTER (inside) AS mean_in, avg(credit_score) FILTER (NOT inside) AS mean_out,
       mean_in / nullif(mean_out, 0) AS lift
FROM (
    SELECT credit_score, repay_to_borrow_ratio > 1 AS repays_more, account_age_days > 90 AS mature,
           unique_actions >= 3 AS diverse, liquidation_count > 0 AS liquidated
    FROM {scored_wallets}
) UNPIVOT (inside FOR cohort IN (repays_more, mature, diverse, liquidated))
GROUP BY cohort
