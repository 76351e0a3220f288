WITH events AS (SELECT DISTINCT event_id, protocol, action, action_category FROM {normalize_chain_events}),
rules AS (
    SELECT *, lower(regexp_replace(match_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS needle
    FROM action_rules
    WHERE category IS NOT NULL AND needle <> ''
)
SELECT event_id, action, action_category AS default_category, rule_id, coalesce(category, 'other') AS category
FROM events
LEFT JOIN rules ON contains(action, needle) AND (rules.protocol IS NULL OR rules.protocol = events.protocol)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY rule_order, rule_id) = 1
