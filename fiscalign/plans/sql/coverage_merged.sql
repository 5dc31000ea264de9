SELECT parent_merchant, bool_or(product = 'dashboard') AS in_dashboard,
       bool_or(product = 'subscription') AS in_subscription,
       EXISTS (SELECT 1 FROM coverage c WHERE c.parent_merchant = g.parent_merchant) AS is_backtested
FROM coverage_grid g
WHERE is_active AND is_latest AND product IN ('dashboard', 'subscription')
GROUP BY parent_merchant
