SELECT o.parent_merchant, o.merchant, s.*
FROM daily_sales s
JOIN canonical_options o ON o.tab = s.tab
WHERE o.parent_merchant IN (SELECT parent_merchant FROM extra_week_detect)
