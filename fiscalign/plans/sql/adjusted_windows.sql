WITH chosen (parent_merchant, label, scenario, begin_offset, end_offset) AS (
    SELECT *, 'extra_week', 0, -7 FROM extra_week_quarters
    UNION ALL SELECT *, 'ratio', 7, 0 FROM extra_week_quarters
    UNION ALL SELECT *, 'calendar_shift', 7, 7 FROM shifted_quarters
    UNION ALL SELECT *, 'lapping', 7, 0 FROM shifted_quarters
    UNION ALL
    SELECT p.parent_merchant, p.label, 'prelim', 7, 7
    FROM calendar_periods p
    SEMI JOIN extra_week_detect d ON d.parent_merchant = p.parent_merchant AND p.series = 'Prelim' || d.label[1:2]
)
SELECT scenario, parent_merchant, label, period_begin_date, period_end_date, days, report_days - days AS days_left,
       period_begin_date + begin_offset AS begin_date_adjusted, period_end_date + end_offset AS end_date_final,
       report_end_date + end_offset AS report_end_date_adjusted
FROM chosen
JOIN calendar_periods USING (parent_merchant, label)
WHERE days >= 14
