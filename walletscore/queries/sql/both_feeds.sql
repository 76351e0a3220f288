-- The clean rows of both feeds; those of the main feed have no network.
SELECT wallet, ts, amount, action_category, NULL AS network FROM {clean_transactions}
UNION ALL
SELECT wallet, ts, amount, action_category, network FROM {normalize_chain_events}
