SELECT wallet, bot_like_score, amount_variance, transaction_regularity, burst_activity_score
FROM {wallet_features}
