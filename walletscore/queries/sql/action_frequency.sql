SELECT action_category, count(*) AS transactions,
       row_number() OVER (ORDER BY count(*) DESC, action_category) AS position
FROM {clean_transactions}
GROUP BY action_category
