WITH history AS {clean_transactions}
SELECT wallet, feature, CASE WHEN abs(scaled) < 1e-9 THEN 0 ELSE scaled END AS scaled_value
FROM (
    SELECT wallet, feature, (coalesce(value, 0) - median) / scale AS scaled
    FROM {feature_values} JOIN {feature_profile} USING (feature)
    WHERE selected
)
