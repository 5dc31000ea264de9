-- The rows of every scenario and both methods, before the rules of the individual reports.
WITH by_method AS (
    SELECT scenario, parent_merchant, merchant, label,
           'cs' AS method_flag, cs_amount AS raw, cs_amount_adjusted AS adjusted
    FROM window_sales
    UNION ALL
    SELECT scenario, parent_merchant, merchant, label, 'index', index_amount, index_amount_adjusted
    FROM window_sales SEMI JOIN window_denominators USING (scenario, parent_merchant, label)
), described AS (
    SELECT m.*, w.* EXCLUDE (scenario, parent_merchant, label), p.prior_label, d.denom_unadjusted, d.denom_adjusted
    FROM by_method m
    JOIN adjusted_windows w USING (scenario, parent_merchant, label)
    JOIN linked_periods p USING (parent_merchant, label)
    LEFT JOIN window_denominators d USING (scenario, parent_merchant, label)
)
SELECT c.scenario, o.order_id, o.format_name, c.parent_merchant, c.merchant, p.days, p.label AS previous_label,
       p.period_begin_date AS current_begin_date, p.period_end_date AS current_end_date,
       p.begin_date_adjusted AS current_begin_date_adjusted, p.end_date_final AS current_end_date_final,
       c.label AS current_label,
       p.raw AS previous_transaction_amount, p.adjusted AS previous_transaction_amount_adjusted,
       c.raw AS current_transaction_amount, c.adjusted AS current_transaction_amount_adjusted,
       p.denom_unadjusted AS previous_denom_unadjusted, p.denom_adjusted AS previous_denom_adjusted,
       c.denom_unadjusted AS current_denom_unadjusted, c.denom_adjusted AS current_denom_adjusted,
       p.days AS previous_days, c.days AS current_days, c.method_flag
FROM described c
JOIN described p USING (scenario, method_flag, parent_merchant, merchant)
JOIN canonical_options o USING (parent_merchant, merchant)
WHERE p.label = c.prior_label
