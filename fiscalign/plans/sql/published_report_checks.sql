SELECT method_flag || '_' || report || '_report' AS report_name,
       count(current_label) AS n_rows,
       count(DISTINCT (parent_merchant, merchant, current_label)) FILTER (current_label IS NOT NULL) AS n_pairs,
       count(current_label) FILTER (order_id IS NULL OR format_name IS NULL) AS n_unnamed,
       count(current_label) FILTER (least(
           coalesce(previous_transaction_amount, 0), coalesce(previous_transaction_amount_adjusted, 0),
           coalesce(current_transaction_amount, 0), coalesce(current_transaction_amount_adjusted, 0)) <= 0
       ) AS n_unusable,
       count(current_label) FILTER (parent_merchant NOT IN (
           SELECT parent_merchant FROM product_coverage
           WHERE status = 'active' AND snapshot_date = DATE '2019-03-13' AND parent_merchant IS NOT NULL)
       ) AS n_unlisted,
       sum(current_transaction_amount) AS current_amount
FROM (VALUES ('cs'), ('index')) methods (method_flag)
CROSS JOIN (VALUES ('extra_week'), ('calendar_shift'), ('ratio'), ('prelim'), ('lapping'), ('prelim_final')) k (report)
LEFT JOIN adjusted_panel_sales USING (method_flag, report)
GROUP BY method_flag, report
