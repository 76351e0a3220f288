WITH history AS {clean_transactions}
SELECT feature, is_numeric, total_wallets, present_wallets, infinite_wallets, selected FROM {feature_profile}
