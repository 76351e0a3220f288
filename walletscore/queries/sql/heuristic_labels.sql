SELECT wallet, health_term, repay_term, age_term, diversity_term, liquidation_penalty, bot_penalty, label
FROM {scored_wallets}
