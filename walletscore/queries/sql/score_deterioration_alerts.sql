SELECT wallet, month, lag(month) OVER by_month AS previous_month, lag(credit_score) OVER by_month AS previous_score,
       credit_score, previous_score - credit_score AS score_drop, lag(tier) OVER by_month AS previous_tier, tier,
       liquidation_count - lag(liquidation_count) OVER by_month AS new_liquidations
FROM {scored_months}
WINDOW by_month AS (PARTITION BY wallet ORDER BY month)
QUALIFY score_drop > 0 AND tier <> previous_tier
