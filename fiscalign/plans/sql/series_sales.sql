-- Every dated sales row under each series that its tab feeds.
SELECT o.parent_merchant, o.merchant, s.*
FROM daily_sales s
JOIN canonical_options o ON o.tab = s.tab
WHERE o.parent_merchant IS NOT NULL AND o.merchant IS NOT NULL AND s.date IS NOT NULL
