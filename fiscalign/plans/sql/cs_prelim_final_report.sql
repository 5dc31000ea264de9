SELECT p.*, r.current_transaction_amount::DOUBLE / r.current_transaction_amount_adjusted AS transaction_amount_ratio
FROM cs_prelim_report p
JOIN cs_ratio_report r USING (format_name)
WHERE p.previous_label = concat('Prelim', r.current_label) AND r.current_transaction_amount_adjusted > 0
