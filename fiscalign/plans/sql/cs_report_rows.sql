SELECT * EXCLUDE (
    previous_denom_unadjusted, previous_denom_adjusted, current_denom_unadjusted, current_denom_adjusted,
    previous_days, current_days
)
FROM report_rows
WHERE method_flag = 'cs'
