WITH gains AS (
    SELECT wallet, credit_score,
           health_term + repay_term + age_term + diversity_term - liquidation_penalty - bot_penalty AS balance,
           (0.4 + 0.3 * 0.6) * liquidation_rate AS liquidations,
           (0.2 + 0.3 * 0.4) * greatest(borrow_count - repay_count, 0) / (borrow_count + 1) AS few_repayments,
           (0.2 + 0.3 * 0.4) * if(borrow_count + repay_count = 0, 0.5, 0)::DOUBLE AS no_credit_history,
           0.2 - age_term AS short_history,
           0.1 - diversity_term AS narrow_activity,
           bot_penalty AS bot_like_timing
    FROM {scored_wallets}
)
SELECT wallet, credit_score, reason,
       round_even(round(1000 * least(greatest(balance + gain, 0), 1), 6), 0)::BIGINT - credit_score AS points_lost,
       row_number() OVER (PARTITION BY wallet ORDER BY points_lost DESC, reason) AS position
FROM gains UNPIVOT (gain FOR reason IN (
    liquidations, few_repayments, no_credit_history, short_history, narrow_activity, bot_like_timing))
WHERE points_lost > 0
