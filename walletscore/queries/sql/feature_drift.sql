WITH earlier AS (
    WITH history AS (SELECT * FROM {clean_transactions} WHERE received_at < TIMESTAMP '2024-07-01')
    SELECT feature, median AS old_median, scale AS old_scale FROM {feature_profile} WHERE selected
),
latest AS (SELECT feature, median AS new_median, scale AS new_scale FROM {robust_scaler_stats})
SELECT *,
       CASE WHEN abs(new_median - old_median) / old_scale < 1e-9 THEN 0
            ELSE (new_median - old_median) / old_scale END AS median_shift,
       new_scale / old_scale AS scale_ratio
FROM earlier FULL JOIN latest USING (feature)
