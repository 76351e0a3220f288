SELECT wallet, COLUMNS('_(count|sum)$'), repay_to_borrow_ratio, repay_volume_ratio, liquidation_rate, action_diversity
FROM {wallet_features}
