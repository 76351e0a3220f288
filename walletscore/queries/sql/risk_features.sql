SELECT wallet, has_liquidations, liquidation_frequency, time_between_transactions_std, regular_activity_score,
       late_night_activity_ratio, weekend_activity_ratio
FROM {wallet_features}
