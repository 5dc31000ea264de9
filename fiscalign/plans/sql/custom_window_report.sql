WITH raw AS (
    SELECT parent_merchant, merchant, label, prior_label, days, period_begin_date, period_end_date,
           sum(cs_amount_all) AS raw
    FROM period_sales_rows
    WHERE fiscal_quarter = 4 AND days >= 14
    GROUP BY ALL
), adjusted AS (
    SELECT parent_merchant, merchant, label, sum(cs_amount_all) AS adjusted
    FROM series_sales JOIN calendar_periods USING (parent_merchant)
    WHERE date BETWEEN period_begin_date - 7 AND period_end_date - 7
    GROUP BY ALL
), totals AS (
    SELECT * FROM raw JOIN adjusted USING (parent_merchant, merchant, label)
)
SELECT o.order_id, o.format_name, parent_merchant, merchant, p.days, p.label AS previous_label,
       p.period_begin_date AS current_begin_date, p.period_end_date AS current_end_date,
       p.period_begin_date - 7 AS current_begin_date_adjusted, p.period_end_date - 7 AS current_end_date_final,
       c.label AS current_label,
       p.raw AS previous_transaction_amount, p.adjusted AS previous_transaction_amount_adjusted,
       c.raw AS current_transaction_amount, c.adjusted AS current_transaction_amount_adjusted, 'cs' AS method_flag
FROM totals c
JOIN totals p USING (parent_merchant, merchant)
JOIN canonical_options o USING (parent_merchant, merchant)
WHERE p.label = c.prior_label AND c.raw > p.adjusted
