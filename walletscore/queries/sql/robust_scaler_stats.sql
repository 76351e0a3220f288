WITH history AS {clean_transactions}
SELECT feature, q25, median, q75, scale FROM {feature_profile} WHERE selected
