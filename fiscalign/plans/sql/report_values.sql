-- Report rows with their four amounts as comparable values: for the index method, per panel transaction.
SELECT *,
       previous_transaction_amount::DOUBLE / CASE WHEN method_flag = 'cs' THEN 1
           WHEN previous_denom_unadjusted > 0 THEN previous_denom_unadjusted END AS last_year,
       previous_transaction_amount_adjusted::DOUBLE / CASE WHEN method_flag = 'cs' THEN 1
           WHEN previous_denom_adjusted > 0 THEN previous_denom_adjusted END AS last_year_adjusted,
       current_transaction_amount::DOUBLE / CASE WHEN method_flag = 'cs' THEN 1
           WHEN current_denom_unadjusted > 0 THEN current_denom_unadjusted END AS this_year,
       current_transaction_amount_adjusted::DOUBLE / CASE WHEN method_flag = 'cs' THEN 1
           WHEN current_denom_adjusted > 0 THEN current_denom_adjusted END AS this_year_adjusted
FROM adjusted_panel_sales
