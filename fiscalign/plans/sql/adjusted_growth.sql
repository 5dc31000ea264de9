SELECT DISTINCT report, method_flag, parent_merchant, merchant, current_label,
       CASE WHEN last_year > 0
            THEN this_year / last_year * coalesce(current_days / previous_days, 1) - 1 END AS raw_growth,
       CASE WHEN report = 'extra_week' AND last_year > 0 THEN this_year_adjusted / last_year - 1
            WHEN report = 'calendar_shift' AND last_year_adjusted > 0 THEN this_year / last_year_adjusted - 1
       END AS like_week_growth
FROM report_values
WHERE report IN ('extra_week', 'calendar_shift')
