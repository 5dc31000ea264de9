SELECT l.product, r.*
FROM adjusted_panel_sales r
JOIN coverage_active_list l ON l.parent_merchant = r.parent_merchant
WHERE r.report <> 'lapping'
