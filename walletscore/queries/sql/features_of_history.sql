-- The features of each wallet in `history`, which has wallet, ts, amount and action_category.
WITH steps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY wallet ORDER BY ts) AS gap,
           count(*) OVER (PARTITION BY wallet, ts::DATE) AS day_size
    FROM history
),
measured AS (
    SELECT wallet, count(*) AS total_transactions, min(ts) AS first_transaction, max(ts) AS last_transaction,
           round(coalesce(nullif(sum(amount), 'NaN'), 0), 6) AS total_volume,
           round(coalesce(nullif(sum(amount) / count(*), 'NaN'), 0), 6) AS avg_transaction_size,
           CASE WHEN bool_or(isinf(amount)) OR count(*) = 1 THEN 0
                ELSE round(stddev_samp(amount) FILTER (isfinite(amount)), 6) END AS transaction_size_std,
           round(min(amount), 6) AS min_transaction_size, round(max(amount), 6) AS max_transaction_size,
           count(DISTINCT action_category) AS unique_actions,
           (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS account_age_days,
           total_transactions / (account_age_days + 1) AS avg_transactions_per_day,
           count(*) FILTER (action_category = 'deposit') AS deposit_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'deposit'), 'NaN'), 0) AS deposit_sum,
           count(*) FILTER (action_category = 'borrow') AS borrow_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'borrow'), 'NaN'), 0) AS borrow_sum,
           count(*) FILTER (action_category = 'repay') AS repay_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'repay'), 'NaN'), 0) AS repay_sum,
           count(*) FILTER (action_category = 'withdraw') AS withdraw_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'withdraw'), 'NaN'), 0) AS withdraw_sum,
           count(*) FILTER (action_category = 'liquidation') AS liquidation_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'liquidation'), 'NaN'), 0) AS liquidation_sum,
           count(*) FILTER (action_category = 'flashloan') AS flashloan_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'flashloan'), 'NaN'), 0) AS flashloan_sum,
           count(*) FILTER (action_category = 'other') AS other_count,
           coalesce(nullif(sum(amount) FILTER (action_category = 'other'), 'NaN'), 0) AS other_sum,
           stddev_samp(gap) AS gap_std, avg(gap) AS gap_mean,
           avg((hour(ts) <= 6)::INT) AS night_share, avg((isodow(ts) >= 6)::INT) AS weekend_share,
           count(DISTINCT amount) / count(*) AS distinct_share,
           max(day_size) / (count(*) / count(DISTINCT ts::DATE)) AS burst
    FROM steps
    GROUP BY wallet
)
SELECT * EXCLUDE (gap_std, gap_mean, night_share, weekend_share, distinct_share, burst),
       repay_count / (borrow_count + 1) AS repay_to_borrow_ratio,
       coalesce(nullif(repay_sum / nullif(borrow_sum + 1, 0), 'NaN'), 0) AS repay_volume_ratio,
       liquidation_count / total_transactions AS liquidation_rate,
       len([value FOR value IN [
           deposit_count, deposit_sum, borrow_count, borrow_sum, repay_count, repay_sum, withdraw_count,
           withdraw_sum, liquidation_count, liquidation_sum, flashloan_count, flashloan_sum, other_count,
           other_sum, repay_to_borrow_ratio, repay_volume_ratio, liquidation_rate
       ] IF value > 0]) AS action_diversity,
       (liquidation_count > 0)::BIGINT AS has_liquidations,
       liquidation_count AS liquidation_frequency,
       coalesce(gap_std / 3600e6, 0) AS time_between_transactions_std,
       CASE WHEN total_transactions < 3 OR gap_mean = 0 THEN 0 ELSE 1 / (1 + gap_std / gap_mean) END
           AS regular_activity_score,
       night_share AS late_night_activity_ratio,
       weekend_share AS weekend_activity_ratio,
       0::DOUBLE AS bot_like_score,
       CASE WHEN total_transactions > 1 THEN distinct_share ELSE 0 END AS amount_variance,
       CASE WHEN total_transactions >= 3 AND gap_mean = 0 THEN 0.5 ELSE regular_activity_score END
           AS transaction_regularity,
       CASE WHEN total_transactions > 1 THEN burst ELSE 0 END AS burst_activity_score,
       total_volume / total_transactions AS volume_per_transaction,
       0.4 * repay_to_borrow_ratio + 0.6 * (1 - liquidation_rate) AS position_health_score,
       CASE WHEN total_volume > -1 THEN ln(1 + total_volume) END AS total_volume_log,
       CASE WHEN avg_transaction_size > -1 THEN ln(1 + avg_transaction_size) END AS avg_transaction_size_log,
       CASE WHEN max_transaction_size > -1 THEN ln(1 + max_transaction_size) END AS max_transaction_size_log
FROM measured
