SELECT p.*, r.current_transaction_amount::DOUBLE / r.current_transaction_amount_adjusted AS transaction_amount_ratio,
       r.current_denom_unadjusted::DOUBLE / r.current_denom_adjusted AS denom_ratio,
       r.current_days::DOUBLE / r.previous_days AS day_ratio
FROM index_prelim_report p
JOIN index_ratio_report r USING (format_name)
WHERE p.previous_label = concat('Prelim', r.current_label)
  AND r.current_transaction_amount_adjusted > 0 AND r.current_denom_adjusted > 0
