WITH parts AS (
    SELECT method_flag, format_name, parent_merchant, merchant, current_label,
           CASE WHEN last_year_adjusted > 0 THEN this_year / last_year_adjusted - 1 END AS like_week_growth,
           CASE WHEN method_flag = 'cs' THEN transaction_amount_ratio
                WHEN denom_ratio > 0 THEN transaction_amount_ratio * day_ratio / denom_ratio END AS extra_week_factor
    FROM report_values
    WHERE report = 'prelim_final'
)
SELECT *, CASE WHEN extra_week_factor > 0 THEN (1 + like_week_growth) / extra_week_factor - 1 END AS projected_growth
FROM parts
