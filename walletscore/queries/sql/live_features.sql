SELECT basic.*, borrow_count, repay_count, liquidation_count, repay_to_borrow_ratio, liquidation_rate,
       position_health_score, late_night_activity_ratio, weekend_activity_ratio, burst_activity_score
FROM {basic_features} AS basic JOIN {wallet_features} USING (wallet)
