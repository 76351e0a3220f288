SELECT wallet, literal_diversity, round_even(raw, 0)::BIGINT AS literal_score,
       CASE WHEN raw >= 800 THEN 'Low Risk' WHEN raw >= 600 THEN 'Medium Risk'
            WHEN raw >= 400 THEN 'High Risk' ELSE 'Very High Risk' END AS literal_category,
       credit_score, credit_score - literal_score AS score_change
FROM (
    SELECT wallet, credit_score,
           action_diversity - (repay_to_borrow_ratio > 0)::INT - (repay_volume_ratio > 0)::INT
               - (liquidation_rate > 0)::INT AS literal_diversity,
           round(1000 * round(0.18 + age_term + 0.1 * least(literal_diversity / 5, 1) - bot_penalty, 9), 6) AS raw
    FROM {scored_wallets}
)
